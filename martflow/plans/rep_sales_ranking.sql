-- Representatives ranked by yearly revenue within their territory.
WITH p AS (SELECT CAST(year(l.OrderDate) AS BIGINT) AS Year, e.Territory, e.EmployeeID, max(e.FullName) AS FullName,
                  sum(l.OrderQty * l.UnitPrice * (1 - l.UnitPriceDiscount)) AS r
           FROM (SELECT DISTINCT * FROM order_lines) l JOIN employees e ON l.EmployeeID = e.EmployeeID GROUP BY 1, 2, 3)
SELECT Year, Territory, EmployeeID, FullName, CAST(round(r, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(rank() OVER (PARTITION BY Year, Territory ORDER BY r DESC) AS BIGINT) AS rank
FROM p
