WITH judged AS (
    SELECT request_id, emp_id, row_number() OVER (PARTITION BY emp_id ORDER BY request_id) AS turn,
           CASE WHEN emp_id IS NULL THEN 'generated'
                WHEN turn > 1 OR emp_id IN (SELECT emp_id FROM employees) THEN 'clash'
                ELSE 'supplied' END AS outcome
    FROM hire_requests
),
in_use AS (SELECT emp_id FROM employees UNION ALL SELECT emp_id FROM judged WHERE outcome = 'supplied')
SELECT request_id, outcome,
       CASE outcome WHEN 'supplied' THEN emp_id
                    WHEN 'generated' THEN (SELECT coalesce(max(emp_id), 0) FROM in_use) + turn
       END AS new_emp_id
FROM judged
