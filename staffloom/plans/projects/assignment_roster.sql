SELECT emp_id, project_id, first_name || ' ' || last_name AS full_name, dept_name, project_name, role, hours
FROM employees e
JOIN departments d ON d.dept_id = e.dept_id
JOIN emp_projects USING (emp_id)
JOIN projects USING (project_id)
WHERE lower(rtrim(e.status, ' ')) = 'active'
