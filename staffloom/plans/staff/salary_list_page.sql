SELECT row_number() OVER (ORDER BY salary DESC NULLS LAST, emp_id) AS list_position,
       emp_id, first_name || ' ' || last_name AS full_name, salary, dept_name
FROM employees JOIN departments USING (dept_id)
WHERE lower(rtrim(status, ' ')) = 'active'
QUALIFY list_position BETWEEN 6 AND 10
