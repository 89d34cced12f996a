-- Days from order to shipment and the shipment status against the due date.
SELECT SalesOrderID, SalesOrderDetailID,
       CAST(date_diff('day', OrderDate, ShipDate) AS BIGINT) AS DeliveryTAT,
       CASE WHEN ShipDate < DueDate THEN 'Early' WHEN ShipDate = DueDate THEN 'Normal'
            WHEN ShipDate > DueDate THEN 'Late' END AS ShipmentStatus
FROM order_lines
