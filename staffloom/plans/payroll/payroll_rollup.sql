WITH staff AS (
    SELECT dept_id, dept_name, lower(rtrim(status, ' ')) AS status, salary
    FROM employees JOIN departments USING (dept_id)
),
lines AS (
    SELECT 'detail' AS row_kind, * FROM staff
    UNION ALL SELECT 'subtotal', dept_id, dept_name, 'ALL STATUSES', salary FROM staff
    UNION ALL SELECT 'total', NULL, 'GRAND TOTAL', 'ALL STATUSES', salary FROM staff
)
SELECT row_kind, dept_id, dept_name, status, count(*) AS headcount,
       sum(salary)::DECIMAL(20, 2) AS total_salary, avg(salary) AS avg_salary
FROM lines
GROUP BY ALL
