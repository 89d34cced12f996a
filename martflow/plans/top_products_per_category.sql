-- Ten best-selling products per category, ties at the cut kept.
WITH lc AS (SELECT l.*, rc.CategoryName, OrderQty * UnitPrice * (1 - UnitPriceDiscount) AS r FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT p.ProductID, pc.CategoryName FROM products p JOIN product_subcategories s ON p.SubCategoryID = s.SubCategoryID JOIN product_categories pc ON s.CategoryID = pc.CategoryID) rc ON l.ProductID = rc.ProductID),
p AS (SELECT CategoryName, ProductID, sum(r) AS r FROM lc GROUP BY 1, 2),
k AS (SELECT *, rank() OVER (PARTITION BY CategoryName ORDER BY r DESC) AS rk FROM p)
SELECT CategoryName, ProductID, CAST(round(r, 2) AS DECIMAL(38,2)) AS revenue, CAST(rk AS BIGINT) AS rank
FROM k WHERE rk <= 10
