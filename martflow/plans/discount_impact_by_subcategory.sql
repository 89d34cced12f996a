-- Gross, revenue and discount given per subcategory.
WITH rs AS (SELECT DISTINCT p.ProductID, s.SubCategoryName FROM products p JOIN product_subcategories s ON p.SubCategoryID = s.SubCategoryID),
ls AS (SELECT l.*, rs.SubCategoryName FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN rs ON l.ProductID = rs.ProductID)
SELECT SubCategoryName, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE UnitPriceDiscount > 0) AS BIGINT) AS discounted_lines,
       CAST(round(sum(OrderQty * UnitPrice), 2) AS DECIMAL(38,2)) AS gross,
       CAST(round(sum(OrderQty * UnitPrice * (1 - UnitPriceDiscount)), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(OrderQty * UnitPrice) - sum(OrderQty * UnitPrice * (1 - UnitPriceDiscount)), 2) AS DECIMAL(38,2)) AS discount_given
FROM ls GROUP BY 1
