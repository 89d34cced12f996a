-- Order lines that reach no fact row, by the first join stage they fail.
WITH prod AS (SELECT DISTINCT ProductID FROM products),
sub AS (SELECT DISTINCT p.ProductID FROM products p JOIN product_subcategories s ON p.SubCategoryID = s.SubCategoryID),
cat AS (SELECT DISTINCT p.ProductID FROM products p JOIN product_subcategories s ON p.SubCategoryID = s.SubCategoryID
        JOIN product_categories c ON s.CategoryID = c.CategoryID),
vend AS (SELECT DISTINCT vp.ProductID FROM vendor_product vp JOIN vendor_accounts v ON vp.VendorID = v.VendorID),
r AS (
    SELECT CASE
        WHEN o.CustomerID IS NULL OR o.CustomerID NOT IN (SELECT CustomerID FROM customers WHERE CustomerID IS NOT NULL) THEN 'customer'
        WHEN o.ProductID IS NULL OR o.ProductID NOT IN (SELECT ProductID FROM prod) THEN 'product'
        WHEN o.ProductID NOT IN (SELECT ProductID FROM sub) THEN 'subcategory'
        WHEN o.ProductID NOT IN (SELECT ProductID FROM cat) THEN 'category'
        WHEN o.ProductID NOT IN (SELECT ProductID FROM vend) THEN 'vendor' END AS reason
    FROM order_lines o
),
reasons AS (SELECT * FROM (VALUES ('customer'), ('product'), ('subcategory'), ('category'), ('vendor')) t(reason))
SELECT reasons.reason, CAST(count(r.reason) AS BIGINT) AS lines
FROM reasons LEFT JOIN r ON reasons.reason = r.reason
GROUP BY reasons.reason
