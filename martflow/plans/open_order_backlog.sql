-- Lines open on each day, counted day by day.
WITH l AS (SELECT *, OrderQty * UnitPrice * (1 - UnitPriceDiscount) AS r FROM (SELECT DISTINCT * FROM order_lines)),
days AS (SELECT CAST(unnest(generate_series(min(OrderDate), greatest(max(OrderDate), max(ShipDate)), INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT day, count(r) AS open_lines, count(r) FILTER (DueDate < day) AS overdue_lines, CAST(round(coalesce(sum(r), 0), 2) AS DECIMAL(38,2)) AS open_value
FROM days LEFT JOIN l ON OrderDate <= day AND (ShipDate > day OR ShipDate IS NULL) GROUP BY 1
