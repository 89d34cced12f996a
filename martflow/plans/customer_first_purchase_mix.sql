-- Categories reached by customers' first orders.
WITH l AS (SELECT DISTINCT * FROM order_lines),
f AS (SELECT CustomerID, arg_min(SalesOrderID, (OrderDate, SalesOrderID)) AS o FROM l WHERE CustomerID IS NOT NULL GROUP BY 1),
fl AS (SELECT l.* FROM l JOIN f ON l.CustomerID = f.CustomerID AND l.SalesOrderID = f.o),
rc AS (SELECT DISTINCT p.ProductID, pc.CategoryName FROM products p JOIN product_subcategories s ON p.SubCategoryID = s.SubCategoryID JOIN product_categories pc ON s.CategoryID = pc.CategoryID)
SELECT rc.CategoryName, CAST(count(DISTINCT fl.CustomerID) AS BIGINT) AS customers,
       CAST(count(DISTINCT fl.SalesOrderID) AS BIGINT) AS orders
FROM fl LEFT JOIN rc ON fl.ProductID = rc.ProductID GROUP BY 1
