WITH closed AS (
    SELECT dept_id FROM departments INTERSECT SELECT dept_id FROM dept_requests WHERE kind = 'close'
),
ended AS (SELECT project_id FROM projects WHERE dept_id IN (FROM closed))
SELECT 'departments' AS table_name, dept_id::VARCHAR AS row_key, 'deleted' AS effect FROM closed
UNION ALL SELECT 'employees', emp_id::VARCHAR, 'set_null' FROM employees WHERE dept_id IN (FROM closed)
UNION ALL SELECT 'projects', project_id::VARCHAR, 'deleted' FROM ended
UNION ALL SELECT 'emp_projects', emp_id || ':' || project_id, 'deleted'
          FROM emp_projects WHERE project_id IN (FROM ended)
