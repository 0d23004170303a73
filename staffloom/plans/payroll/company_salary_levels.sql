SELECT emp_id, salary,
       CASE WHEN salary IS NOT NULL THEN dense_rank() OVER (ORDER BY salary DESC NULLS LAST) END
           AS salary_level
FROM employees
WHERE lower(rtrim(status, ' ')) = 'active'
