WITH first_per_department AS (
    SELECT * FROM dept_requests
    WHERE kind = 'renumber' AND dept_id IN (SELECT dept_id FROM departments)
      AND to_dept_id IS NOT NULL AND to_dept_id NOT IN (SELECT dept_id FROM departments)
    QUALIFY row_number() OVER (PARTITION BY dept_id ORDER BY request_id) = 1
),
granted AS (
    SELECT * FROM first_per_department
    QUALIFY row_number() OVER (PARTITION BY to_dept_id ORDER BY request_id) = 1
),
all_rows(table_name, row_id, dept_id) AS (
    SELECT 'departments', dept_id, dept_id FROM departments
    UNION ALL SELECT 'employees', emp_id, dept_id FROM employees
    UNION ALL SELECT 'projects', project_id, dept_id FROM projects
)
SELECT table_name, row_id, dept_id AS old_dept_id, coalesce(to_dept_id, dept_id) AS new_dept_id
FROM all_rows LEFT JOIN granted USING (dept_id)
