WITH latest AS (
    SELECT * FROM employee_changes
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY change_id DESC) = 1
)
SELECT * FROM employees WHERE emp_id NOT IN (SELECT emp_id FROM latest)
UNION ALL
SELECT emp_id, COLUMNS('^new_') FROM latest WHERE op <> 'DELETE'
