WITH parsed AS (
    SELECT *, if(submitted_at < '2025-04-01', 1, 2) AS delivery,
           CASE WHEN hire_date = 'DEFAULT' THEN submitted_at::DATE
                WHEN length(hire_date) = 10 AND try_cast(hire_date AS DATE)::VARCHAR = hire_date
                THEN try_cast(hire_date AS DATE) END AS day,
           first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
               AND (hire_date IS NULL OR day IS NOT NULL) AS is_valid
    FROM hire_requests
), judged AS (
    SELECT *, CASE WHEN NOT is_valid THEN 'invalid'
                   WHEN emp_id IS NULL THEN 'generated'
                   WHEN emp_id IN (SELECT emp_id FROM employees)
                     OR row_number() OVER (PARTITION BY is_valid, emp_id ORDER BY delivery, request_id) > 1 THEN 'clash'
                   ELSE 'supplied' END AS kind,
           row_number() OVER (PARTITION BY is_valid, emp_id, delivery ORDER BY request_id) AS turn
    FROM parsed
), held AS (
    SELECT 0 AS delivery, emp_id FROM employees UNION ALL SELECT delivery, emp_id FROM judged WHERE kind = 'supplied'
), first_keys AS (
    SELECT request_id, turn + (SELECT coalesce(max(emp_id), 0) FROM held WHERE delivery < 2) AS drawn
    FROM judged WHERE kind = 'generated' AND delivery = 1
), second_keys AS (
    SELECT request_id,
           turn + coalesce(greatest((SELECT max(emp_id) FROM held), (SELECT max(drawn) FROM first_keys)), 0) AS drawn
    FROM judged WHERE kind = 'generated' AND delivery = 2
), settled AS (
    SELECT *, if(kind = 'supplied' AND emp_id IN (SELECT drawn FROM first_keys), 'clash', kind) AS outcome
    FROM judged LEFT JOIN (FROM first_keys UNION ALL FROM second_keys) USING (request_id)
)
SELECT request_id, delivery, outcome, coalesce(drawn, emp_id) AS emp_id, email, salary,
       if(status = 'DEFAULT', 'active', status) AS status, day AS hire_date
FROM settled WHERE outcome IN ('supplied', 'generated')
UNION ALL
SELECT request_id, delivery, outcome, NULL, NULL, NULL, NULL, NULL FROM settled WHERE outcome IN ('invalid', 'clash')
