-- The service user's statements grouped into runs split by gaps over ten minutes.
WITH s AS (SELECT query_id, start_time, execution_status,
                  lag(start_time) OVER (ORDER BY start_time, query_id) AS prev
           FROM statement_history WHERE user_name = 'SVC_WAREHOUSE'),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR start_time > prev + INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
                 OVER (ORDER BY start_time, query_id ROWS UNBOUNDED PRECEDING) AS run_no FROM s)
SELECT CAST(run_no AS BIGINT) AS run_no, min(start_time) AS run_start, max(start_time) AS run_end,
       CAST(count(*) AS BIGINT) AS statements,
       CAST(count(*) FILTER (WHERE execution_status = 'FAILED') AS BIGINT) AS failed
FROM r GROUP BY run_no
