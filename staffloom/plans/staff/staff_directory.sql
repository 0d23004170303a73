SELECT row_number() OVER (ORDER BY lower(rtrim(dept_name, ' ')), salary DESC NULLS LAST, emp_id)
           AS list_position,
       emp_id, first_name || ' ' || last_name AS full_name, job_title, dept_name, salary
FROM employees JOIN departments USING (dept_id)
WHERE lower(rtrim(status, ' ')) = 'active'
