WITH parsed AS (
    SELECT *, CASE WHEN hire_date = 'DEFAULT' THEN submitted_at::DATE
                   WHEN length(hire_date) = 10 AND try_cast(hire_date AS DATE)::VARCHAR = hire_date
                   THEN try_cast(hire_date AS DATE) END AS day
    FROM hire_requests
)
SELECT request_id, if(status = 'DEFAULT', 'active', status) AS status, day AS hire_date,
       submitted_at AS created_at, parsed.hire_date IS NOT NULL AND day IS NULL AS bad_date
FROM parsed
