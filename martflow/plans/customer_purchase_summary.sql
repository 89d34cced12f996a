-- Orders, order dates, revenue and average order revenue per customer.
WITH p AS (SELECT CustomerID, count(DISTINCT SalesOrderID) AS orders, min(OrderDate) AS f, max(OrderDate) AS l,
                  sum(OrderQty * UnitPrice * (1 - UnitPriceDiscount)) AS r FROM (SELECT DISTINCT * FROM order_lines) WHERE CustomerID IS NOT NULL GROUP BY 1),
n AS (SELECT CustomerID, min(FullName) AS nm FROM customers GROUP BY 1)
SELECT p.CustomerID, n.nm AS customer_name, CAST(orders AS BIGINT) AS orders, f AS first_order_date,
       l AS last_order_date, CAST(round(r, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(r AS DOUBLE) / orders AS avg_order_revenue
FROM p LEFT JOIN n ON p.CustomerID = n.CustomerID
