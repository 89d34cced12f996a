-- Revenue by category and quarter, category subtotals and a grand total.
WITH l AS (SELECT *, OrderQty * UnitPrice * (1 - UnitPriceDiscount) AS r FROM (SELECT DISTINCT * FROM order_lines)),
lc AS (SELECT l.*, rc.CategoryName FROM l LEFT JOIN (SELECT DISTINCT p.ProductID, pc.CategoryName FROM products p JOIN product_subcategories s ON p.SubCategoryID = s.SubCategoryID JOIN product_categories pc ON s.CategoryID = pc.CategoryID) rc ON l.ProductID = rc.ProductID)
SELECT 'category_quarter' AS level, CategoryName,
       CAST(year(OrderDate) AS VARCHAR) || '-Q' || CAST(quarter(OrderDate) AS VARCHAR) AS QuarterYear,
       CAST(count(*) AS BIGINT) AS lines, CAST(round(sum(r), 2) AS DECIMAL(38,2)) AS revenue
FROM lc GROUP BY 2, 3
UNION ALL
SELECT 'category', CategoryName, NULL, CAST(count(*) AS BIGINT), CAST(round(sum(r), 2) AS DECIMAL(38,2)) FROM lc GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, CAST(count(*) AS BIGINT), CAST(round(sum(r), 2) AS DECIMAL(38,2)) FROM l
