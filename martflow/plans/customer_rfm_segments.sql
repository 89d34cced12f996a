-- Recency, frequency and monetary scores in five bands.
WITH p AS (SELECT CustomerID, CAST(DATE '2026-01-01' - max(OrderDate) AS BIGINT) AS recency_days,
                  CAST(count(DISTINCT SalesOrderID) AS BIGINT) AS frequency, sum(OrderQty * UnitPrice * (1 - UnitPriceDiscount)) AS r
           FROM (SELECT DISTINCT * FROM order_lines) WHERE CustomerID IS NOT NULL GROUP BY 1),
k AS (SELECT *, rank() OVER (ORDER BY recency_days ASC) AS rr, rank() OVER (ORDER BY frequency DESC) AS fr,
             rank() OVER (ORDER BY r DESC) AS mr, count(*) OVER () AS n FROM p)
SELECT CustomerID, recency_days, frequency, CAST(round(r, 2) AS DECIMAL(38,2)) AS monetary,
       CAST(5 - floor(5 * (rr - 1) / n) AS BIGINT) AS r_score,
       CAST(5 - floor(5 * (fr - 1) / n) AS BIGINT) AS f_score,
       CAST(5 - floor(5 * (mr - 1) / n) AS BIGINT) AS m_score
FROM k
