WITH latest AS (
    SELECT * FROM employee_changes
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY change_id DESC) = 1
),
sources AS (
    SELECT emp_id, first_name, last_name, salary, NULL::TIMESTAMP AS deleted_at
    FROM employees WHERE emp_id NOT IN (SELECT emp_id FROM latest)
    UNION ALL
    SELECT emp_id, new_first_name, new_last_name, new_salary, NULL FROM latest WHERE op <> 'DELETE'
    UNION ALL
    SELECT emp_id, old_first_name, old_last_name, old_salary, changed_at FROM latest WHERE op = 'DELETE'
)
SELECT emp_id, first_name || ' ' || last_name AS full_name, salary,
       CASE WHEN salary >= 90000 THEN 'Senior' WHEN salary >= 70000 THEN 'Mid' ELSE 'Junior' END AS band,
       deleted_at IS NOT NULL AS is_deleted, deleted_at
FROM sources
