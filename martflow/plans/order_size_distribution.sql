-- Orders by number of distinct lines.
WITH s AS (SELECT SalesOrderID, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT CAST(n AS BIGINT) AS lines_per_order, CAST(count(*) AS BIGINT) AS orders,
       count(*) / (SELECT count(*) FROM s) AS share
FROM s GROUP BY n
