-- Refresh-step error message for every failed statement.
SELECT query_id, error_code,
  CASE trim(error_code)
    WHEN '100017' THEN 'Invalid Date Format: ' || coalesce(error_message, '')
    WHEN '100018' THEN 'Missing or Incomplete Dates: ' || coalesce(error_message, '')
    WHEN '100' THEN 'Data Type Mismatch Error: ' || coalesce(error_message, '')
    WHEN '99999' THEN 'Unexpected Error: ' || coalesce(error_message, '')
    WHEN '1003' THEN 'Object Not Found Error: ' || coalesce(error_message, '')
    WHEN '1004' THEN 'Feature Not Supported Error: ' || coalesce(error_message, '')
    WHEN '1005' THEN 'Resource Limit Exceeded Error: ' || coalesce(error_message, '')
    WHEN '10001' THEN 'Division by Zero Error: Check for potential division by zero scenarios in your calculations.'
    WHEN '1001' THEN 'Error: Duplicate entry. Data already exists.'
    ELSE 'An error occurred: ' || coalesce(error_message, '') END AS message
FROM statement_history WHERE execution_status = 'FAILED'
