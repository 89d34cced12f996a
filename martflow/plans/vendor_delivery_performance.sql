-- Delivery record per vendor on the fact.
SELECT VendorID, max(VendorName) AS VendorName, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(*) FILTER (WHERE ShipmentStatus = 'Early') AS BIGINT) AS early,
       CAST(count(*) FILTER (WHERE ShipmentStatus = 'Normal') AS BIGINT) AS normal,
       CAST(count(*) FILTER (WHERE ShipmentStatus = 'Late') AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE ShipmentStatus IS NULL) AS BIGINT) AS unknown,
       avg(DeliveryTAT) AS avg_delivery_tat
FROM ({{build_sales_fact}}) f
GROUP BY VendorID
