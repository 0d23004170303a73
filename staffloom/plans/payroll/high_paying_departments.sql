SELECT dept_id, count(*) AS headcount, avg(salary) AS avg_salary
FROM employees
WHERE lower(rtrim(status, ' ')) = 'active'
GROUP BY dept_id
HAVING sum(salary) > 70000 * count(salary)
