-- Start and end times as Asia/Kolkata wall-clock time.
SELECT query_id,
       CAST(timezone('Asia/Kolkata', timezone('UTC', start_time)) AS TIMESTAMP) AS start_local,
       CAST(timezone('Asia/Kolkata', timezone('UTC', end_time)) AS TIMESTAMP) AS end_local
FROM statement_history
