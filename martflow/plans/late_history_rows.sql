-- Statements starting over an hour before one recorded earlier.
WITH p AS (SELECT query_id, start_time,
                  max(start_time) OVER (ORDER BY query_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
           FROM statement_history)
SELECT query_id, start_time, prior_max,
       CAST(floor((epoch_us(prior_max) - epoch_us(start_time)) / 1000000) AS BIGINT) AS lateness_seconds
FROM p WHERE epoch_us(prior_max) - epoch_us(start_time) > 3600000000
