SELECT emp_id, first_name || ' ' || last_name AS full_name, email FROM employees WHERE phone IS NULL
