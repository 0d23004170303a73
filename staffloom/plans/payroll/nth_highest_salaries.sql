WITH ranked AS (
    SELECT DISTINCT salary, dense_rank() OVER (ORDER BY salary DESC) AS place
    FROM employees
    WHERE lower(rtrim(status, ' ')) = 'active' AND salary IS NOT NULL
)
SELECT salary_rank, salary
FROM (VALUES (2), (3)) wanted(salary_rank) LEFT JOIN ranked ON place = salary_rank
