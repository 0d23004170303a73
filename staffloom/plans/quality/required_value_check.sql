WITH cells(request_id, column_name, value, width, is_required) AS (
    SELECT request_id, 'first_name', first_name, 50, true FROM hire_requests
    UNION ALL SELECT request_id, 'last_name', last_name, 50, true FROM hire_requests
    UNION ALL SELECT request_id, 'email', email, 100, true FROM hire_requests
    UNION ALL SELECT request_id, 'phone', phone, 15, false FROM hire_requests
    UNION ALL SELECT request_id, 'job_title', job_title, 80, false FROM hire_requests
    UNION ALL SELECT request_id, 'status', status, 10, false FROM hire_requests
)
SELECT request_id, column_name, if(value IS NULL, 'missing', 'too_long') AS problem,
       length(rtrim(value, ' '))::INTEGER AS value_length
FROM cells
WHERE (is_required AND value IS NULL) OR value_length > width
