-- Buying customers per year and those with two or more orders.
WITH p AS (SELECT year(OrderDate) AS y, CustomerID, count(DISTINCT SalesOrderID) AS o
           FROM order_lines WHERE CustomerID IS NOT NULL GROUP BY 1, 2)
SELECT CAST(y AS BIGINT) AS Year, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE o >= 2) AS BIGINT) AS repeat_customers,
       count(*) FILTER (WHERE o >= 2) / count(*) AS repeat_rate
FROM p GROUP BY y
