SELECT e.emp_id, e.first_name || ' ' || e.last_name AS full_name, e.dept_id
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = e.dept_id)
