-- Master extract versions against order-line versions per detail id.
WITH m AS (SELECT DISTINCT SalesOrderID, SalesOrderDetailID, OrderDate, DueDate, ShipDate, EmployeeID, CustomerID, SubTotal, TaxAmt, Freight, TotalDue, ProductID, OrderQty, UnitPrice, UnitPriceDiscount, LineTotal FROM order_master_lines),
l AS (SELECT DISTINCT * FROM order_lines),
b AS (SELECT * FROM m INTERSECT SELECT * FROM l),
mc AS (SELECT SalesOrderDetailID, count(*) AS mv FROM m GROUP BY 1),
lc AS (SELECT SalesOrderDetailID, count(*) AS lv FROM l GROUP BY 1),
bc AS (SELECT SalesOrderDetailID, count(*) AS bv FROM b GROUP BY 1)
SELECT mc.SalesOrderDetailID,
       CASE WHEN lc.lv IS NULL THEN 'master_only' WHEN lc.lv = mc.mv AND coalesce(bc.bv, 0) = lc.lv THEN 'same' ELSE 'changed' END AS status,
       CAST(mc.mv AS BIGINT) AS master_versions, CAST(coalesce(lc.lv, 0) AS BIGINT) AS line_versions
FROM mc LEFT JOIN lc ON mc.SalesOrderDetailID = lc.SalesOrderDetailID LEFT JOIN bc ON mc.SalesOrderDetailID = bc.SalesOrderDetailID
