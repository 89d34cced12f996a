-- Failure rate per normalised role.
SELECT upper(trim(role_name)) AS role, CAST(count(*) AS BIGINT) AS statements,
       CAST(count(*) FILTER (WHERE execution_status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE execution_status = 'RUNNING') AS BIGINT) AS running,
       CASE WHEN count(*) - count(*) FILTER (WHERE execution_status = 'RUNNING') <> 0
            THEN count(*) FILTER (WHERE execution_status = 'FAILED') / (count(*) - count(*) FILTER (WHERE execution_status = 'RUNNING')) END AS failure_rate
FROM statement_history GROUP BY 1
