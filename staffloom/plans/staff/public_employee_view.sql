SELECT emp_id, first_name || ' ' || last_name AS full_name, status, dept_id, hire_date FROM employees
