WITH requested AS (
    SELECT lower(rtrim(email, ' ')) AS address, count(*) AS request_count, min(request_id) AS first_request_id
    FROM hire_requests
    GROUP BY address
)
SELECT emp_id, email, first_name, last_name, dept_id, request_count, first_request_id
FROM employees JOIN requested ON lower(rtrim(email, ' ')) = address
