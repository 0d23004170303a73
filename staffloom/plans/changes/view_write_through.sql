WITH writes AS (
    SELECT * FROM employee_changes
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY change_id DESC) = 1
),
allowed AS (
    SELECT * FROM writes
    WHERE op = 'DELETE'
       OR (new_first_name IS NOT NULL AND new_last_name IS NOT NULL AND (new_salary > 0) IS NOT FALSE)
),
afterwards AS (
    SELECT emp_id, first_name, last_name, salary, status, dept_id, 'none' AS effect
    FROM employees
    WHERE emp_id NOT IN (SELECT emp_id FROM allowed WHERE op <> 'INSERT')
    UNION ALL
    SELECT emp_id, new_first_name, new_last_name, new_salary, new_status, dept_id, 'updated'
    FROM allowed JOIN employees USING (emp_id)
    WHERE op = 'UPDATE'
    UNION ALL
    SELECT emp_id, new_first_name, new_last_name, new_salary, new_status, new_dept_id, 'inserted'
    FROM allowed
    WHERE op = 'INSERT' AND emp_id NOT IN (SELECT emp_id FROM employees)
)
SELECT emp_id, first_name, last_name, salary, status, dept_name, effect
FROM afterwards LEFT JOIN departments USING (dept_id)
