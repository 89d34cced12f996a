-- Products with no vendor on file, and how many order lines named them.
SELECT p.ProductID, CAST((SELECT count(*) FROM order_lines o WHERE o.ProductID = p.ProductID) AS BIGINT) AS lines_sold
FROM (SELECT DISTINCT ProductID FROM products) p
WHERE p.ProductID NOT IN (SELECT vp.ProductID FROM vendor_product vp JOIN vendor_accounts v ON vp.VendorID = v.VendorID)
