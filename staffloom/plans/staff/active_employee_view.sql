SELECT emp_id, first_name, last_name, salary, age, dept_name, location
FROM employees LEFT JOIN departments USING (dept_id)
WHERE lower(rtrim(status, ' ')) = 'active'
