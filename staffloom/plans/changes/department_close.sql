WITH closed AS (
    SELECT dept_id FROM departments INTERSECT SELECT dept_id FROM dept_requests WHERE kind = 'close'
),
all_rows(table_name, row_id, dept_id, if_closed) AS (
    SELECT 'departments', dept_id, dept_id, 'deleted' FROM departments
    UNION ALL SELECT 'employees', emp_id, dept_id, 'set_null' FROM employees
    UNION ALL SELECT 'projects', project_id, dept_id, 'set_null' FROM projects
)
SELECT table_name, row_id, if(closed.dept_id IS NULL, r.dept_id, NULL) AS dept_id,
       if(closed.dept_id IS NULL, 'kept', if_closed) AS effect
FROM all_rows r LEFT JOIN closed ON closed.dept_id = r.dept_id
