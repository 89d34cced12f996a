-- Customers of each first-order month active in each later month.
WITH a AS (SELECT DISTINCT CustomerID, date_trunc('month', OrderDate) AS m FROM order_lines WHERE CustomerID IS NOT NULL),
f AS (SELECT CustomerID, min(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, count(*) AS size FROM f GROUP BY 1)
SELECT strftime(f.c, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', f.c, a.m) AS BIGINT) AS months_since,
       CAST(s.size AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS active_customers
FROM a JOIN f ON a.CustomerID = f.CustomerID JOIN s ON f.c = s.c
GROUP BY f.c, a.m, s.size
