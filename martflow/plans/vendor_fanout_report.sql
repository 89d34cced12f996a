-- Fact rows produced per order line (customer matches x product-vendor matches).
WITH pv AS (
    SELECT p.ProductID, count(*) AS m FROM products p
    JOIN product_subcategories s ON p.SubCategoryID = s.SubCategoryID
    JOIN product_categories pc ON s.CategoryID = pc.CategoryID
    JOIN vendor_product vp ON p.ProductID = vp.ProductID
    JOIN vendor_accounts v ON vp.VendorID = v.VendorID
    GROUP BY p.ProductID),
cm AS (SELECT CustomerID, count(*) AS m FROM customers GROUP BY CustomerID)
SELECT CAST(coalesce(cm.m, 0) * coalesce(pv.m, 0) AS BIGINT) AS fact_rows_per_line,
       CAST(count(*) AS BIGINT) AS lines
FROM order_lines o LEFT JOIN cm ON o.CustomerID = cm.CustomerID LEFT JOIN pv ON o.ProductID = pv.ProductID
GROUP BY 1
