-- Returns within 90 and 365 days of customers' first orders, by how these shipped.
WITH o AS (SELECT CustomerID, SalesOrderID, min(OrderDate) AS d,
                  CASE WHEN bool_or(ShipDate > DueDate) THEN 'Late' WHEN bool_or(ShipDate IS NULL OR DueDate IS NULL) THEN 'Unknown'
                       ELSE 'On time' END AS shipment
           FROM order_lines WHERE CustomerID IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, row_number() OVER w AS nth, lead(d) OVER w - d AS days FROM o WINDOW w AS (PARTITION BY CustomerID ORDER BY d, SalesOrderID))
SELECT year(d) AS Year, shipment, count(*) AS customers, count(*) FILTER (days <= 90) AS returned_90,
       count(*) FILTER (days <= 365) AS returned_365, count(*) FILTER (days <= 365) / count(*) AS return_rate,
       avg(days) FILTER (days <= 365) AS avg_days
FROM s WHERE nth = 1 AND d <= DATE '2025-01-01' GROUP BY 1, 2
