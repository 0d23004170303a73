WITH events AS (
    SELECT emp_id, NULL::BIGINT AS change_id, true AS employed, salary, status,
           NULL::TIMESTAMP AS changed_at, NULL::VARCHAR AS changed_by
    FROM employees
    UNION
    SELECT emp_id, change_id, op <> 'DELETE', new_salary, new_status, changed_at, changed_by
    FROM employee_changes WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
), turns AS (
    SELECT * FROM events
    WINDOW commits AS (PARTITION BY emp_id ORDER BY change_id NULLS FIRST)
    QUALIFY employed <> lag(employed, 1, false) OVER commits
         OR employed AND (salary IS DISTINCT FROM lag(salary) OVER commits
                          OR lower(rtrim(status, ' ')) IS DISTINCT FROM lag(lower(rtrim(status, ' '))) OVER commits)
), spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY emp_id ORDER BY change_id NULLS FIRST) AS valid_to FROM turns
)
SELECT emp_id, row_number() OVER (PARTITION BY emp_id ORDER BY change_id NULLS FIRST) AS period_no,
       salary, status, changed_at AS valid_from, valid_to, changed_by
FROM spans WHERE employed
