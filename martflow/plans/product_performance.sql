-- Products by revenue with units, orders and dense revenue rank.
WITH p AS (SELECT ProductID, CAST(sum(OrderQty) AS BIGINT) AS units,
                  CAST(count(DISTINCT SalesOrderID) AS BIGINT) AS orders, sum(OrderQty * UnitPrice * (1 - UnitPriceDiscount)) AS r
           FROM (SELECT DISTINCT * FROM order_lines) WHERE ProductID IS NOT NULL GROUP BY ProductID)
SELECT ProductID, units, orders, CAST(round(r, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(dense_rank() OVER (ORDER BY r DESC) AS BIGINT) AS revenue_rank
FROM p
