WITH active AS (SELECT * FROM employees WHERE lower(rtrim(status, ' ')) = 'active')
SELECT emp_id, first_name, salary, (SELECT avg(salary) FROM active) AS company_avg
FROM active
WHERE salary * (SELECT count(salary) FROM active) > (SELECT sum(salary) FROM active)
