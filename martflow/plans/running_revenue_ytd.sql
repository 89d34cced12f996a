-- Monthly revenue with the running year-to-date total.
WITH m AS (SELECT CAST(year(OrderDate) AS BIGINT) AS Year, CAST(month(OrderDate) AS BIGINT) AS Month,
                  sum(OrderQty * UnitPrice * (1 - UnitPriceDiscount)) AS r FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1, 2)
SELECT Year, Month, CAST(round(r, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(r) OVER (PARTITION BY Year ORDER BY Month), 2) AS DECIMAL(38,2)) AS ytd_revenue
FROM m
