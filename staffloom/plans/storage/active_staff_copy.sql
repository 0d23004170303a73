SELECT emp_id, dept_id, salary, first_name FROM employees WHERE lower(rtrim(status, ' ')) = 'active'
