-- Messages of the broken date rules per line, judged on 2025-07-01.
SELECT SalesOrderID, SalesOrderDetailID,
       CASE WHEN OrderDate > DATE '2025-07-01' THEN 'OrderDate cannot be in the future' || chr(10) ELSE '' END
    || CASE WHEN ShipDate < OrderDate THEN 'ShipDate cannot be before OrderDate' || chr(10) ELSE '' END
    || CASE WHEN DueDate < ShipDate THEN 'DueDate cannot be before ShipDate' || chr(10) ELSE '' END
       AS ValidationResults
FROM order_lines
