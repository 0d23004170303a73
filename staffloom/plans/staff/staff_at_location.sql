SELECT emp_id, first_name, last_name, dept_id, salary
FROM employees
WHERE dept_id IN (SELECT dept_id FROM departments WHERE lower(rtrim(location, ' ')) = 'quorrenholm')
