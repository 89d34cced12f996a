-- Customers ranked by revenue with cumulative revenue share.
WITH p AS (SELECT CustomerID, sum(OrderQty * UnitPrice * (1 - UnitPriceDiscount)) AS r FROM (SELECT DISTINCT * FROM order_lines) WHERE CustomerID IS NOT NULL GROUP BY 1)
SELECT CustomerID, CAST(round(r, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY r DESC, CustomerID ASC) AS BIGINT) AS revenue_rank,
       CASE WHEN sum(r) OVER () <> 0 THEN CAST(sum(r) OVER (ORDER BY r DESC, CustomerID ASC ROWS UNBOUNDED PRECEDING) AS DOUBLE)
            / CAST(sum(r) OVER () AS DOUBLE) END AS cum_share
FROM p
