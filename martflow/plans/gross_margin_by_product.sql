-- Revenue, cost of units sold and margin per product.
WITH l AS (SELECT ProductID, sum(OrderQty) AS units, sum(OrderQty * UnitPrice * (1 - UnitPriceDiscount)) AS r FROM (SELECT DISTINCT * FROM order_lines) GROUP BY ProductID),
c AS (SELECT ProductID, min(StandardCost) AS ce FROM products GROUP BY ProductID)
SELECT l.ProductID, CAST(units AS BIGINT) AS units, CAST(round(r, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(units * ce, 2) AS DECIMAL(38,2)) AS cost,
       CAST(round(r - units * ce, 2) AS DECIMAL(38,2)) AS margin,
       CASE WHEN r <> 0 AND ce IS NOT NULL THEN CAST(r - units * ce AS DOUBLE) / CAST(r AS DOUBLE) END AS margin_pct
FROM l JOIN c ON l.ProductID = c.ProductID
