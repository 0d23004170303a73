SELECT emp_id, dept_name, first_name || ' ' || last_name AS full_name, job_title, salary,
       (2025 - year(hire_date))::INTEGER AS years_exp
FROM employees JOIN departments USING (dept_id)
WHERE lower(rtrim(status, ' ')) = 'active' AND lower(rtrim(dept_name, ' ')) IN ('field service', 'treasury')
