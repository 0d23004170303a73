SELECT emp_id, first_name, salary, dept_name
FROM employees JOIN departments USING (dept_id)
WHERE lower(rtrim(status, ' ')) = 'active' AND salary > 70000
