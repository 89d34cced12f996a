-- Categories of each customer's order and of the order right after it.
WITH l AS (SELECT * FROM order_lines WHERE CustomerID IS NOT NULL),
o AS (SELECT CustomerID, SalesOrderID, min(OrderDate) AS d FROM l GROUP BY 1, 2),
s AS (SELECT *, lead(SalesOrderID) OVER w AS next_order, lead(d) OVER w AS next_d FROM o WINDOW w AS (PARTITION BY CustomerID ORDER BY d, SalesOrderID)),
c AS (SELECT DISTINCT l.CustomerID, l.SalesOrderID, pc.CategoryName FROM l JOIN products p ON l.ProductID = p.ProductID
      JOIN product_subcategories sc ON p.SubCategoryID = sc.SubCategoryID JOIN product_categories pc ON sc.CategoryID = pc.CategoryID),
f AS (SELECT s.*, c.CategoryName AS from_category FROM s JOIN c USING (CustomerID, SalesOrderID) WHERE next_order IS NOT NULL)
SELECT from_category, c.CategoryName AS to_category, count(*) AS steps, count(DISTINCT f.CustomerID) AS customers,
       count(*) / any_value(n) AS share, avg(next_d - d) AS avg_days
FROM f JOIN c ON c.CustomerID = f.CustomerID AND c.SalesOrderID = f.next_order
JOIN (SELECT from_category, count(*) AS n FROM f GROUP BY 1) USING (from_category)
GROUP BY 1, 2
