SELECT emp_id, first_name, dept_name,
       (SELECT count(*) FROM emp_projects a WHERE a.emp_id = e.emp_id) AS project_count
FROM employees e JOIN departments USING (dept_id)
WHERE lower(rtrim(status, ' ')) = 'active'
