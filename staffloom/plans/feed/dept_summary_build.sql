SELECT dept_id, dept_name, count(*) AS headcount, sum(salary)::DECIMAL(20, 2) AS total_salary,
       count(*) FILTER (lower(rtrim(status, ' ')) = 'active') AS active_count
FROM employees JOIN departments USING (dept_id)
GROUP BY ALL
