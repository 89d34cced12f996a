-- Yearly category revenue against the year before.
WITH lc AS (SELECT l.*, rc.CategoryName, OrderQty * UnitPrice * (1 - UnitPriceDiscount) AS r FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN (SELECT DISTINCT p.ProductID, pc.CategoryName FROM products p JOIN product_subcategories s ON p.SubCategoryID = s.SubCategoryID JOIN product_categories pc ON s.CategoryID = pc.CategoryID) rc ON l.ProductID = rc.ProductID),
y AS (SELECT CategoryName, CAST(year(OrderDate) AS BIGINT) AS Year, sum(r) AS r FROM lc GROUP BY 1, 2)
SELECT a.CategoryName, a.Year, CAST(round(a.r, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(b.r, 2) AS DECIMAL(38,2)) AS prev_revenue,
       CASE WHEN b.r IS NOT NULL AND b.r <> 0 THEN CAST(a.r AS DOUBLE) / CAST(b.r AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y b ON a.CategoryName IS NOT DISTINCT FROM b.CategoryName AND b.Year = a.Year - 1
