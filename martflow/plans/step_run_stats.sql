-- Statements, failures, rows and run time per step and day.
SELECT step_name, CAST(start_time AS DATE) AS run_date, CAST(count(*) AS BIGINT) AS statements,
       CAST(count(*) FILTER (WHERE execution_status = 'FAILED') AS BIGINT) AS failed,
       CAST(coalesce(sum(rows_produced), 0) AS BIGINT) AS rows_produced,
       avg(epoch_us(end_time) - epoch_us(start_time)) FILTER (WHERE end_time >= start_time) / 1e6 AS avg_seconds,
       max(epoch_us(end_time) - epoch_us(start_time)) FILTER (WHERE end_time >= start_time) / 1e6 AS max_seconds
FROM statement_history WHERE step_name IS NOT NULL GROUP BY 1, 2
