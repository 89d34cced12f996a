-- Orders, distinct lines and revenue per month of order date.
SELECT CAST(year(OrderDate) AS BIGINT) AS Year, CAST(month(OrderDate) AS BIGINT) AS Month,
       CAST(count(DISTINCT SalesOrderID) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
       CAST(round(sum(OrderQty * UnitPrice * (1 - UnitPriceDiscount)), 2) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1, 2
