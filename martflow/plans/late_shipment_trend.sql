-- Monthly share of distinct lines shipped after the due date.
SELECT CAST(year(OrderDate) AS BIGINT) AS Year, CAST(month(OrderDate) AS BIGINT) AS Month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE ShipDate IS NOT NULL AND DueDate IS NOT NULL) AS BIGINT) AS judged,
       CAST(count(*) FILTER (WHERE ShipDate > DueDate) AS BIGINT) AS late,
       CASE WHEN count(*) FILTER (WHERE ShipDate IS NOT NULL AND DueDate IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE ShipDate > DueDate) / count(*) FILTER (WHERE ShipDate IS NOT NULL AND DueDate IS NOT NULL) END AS late_share
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1, 2
