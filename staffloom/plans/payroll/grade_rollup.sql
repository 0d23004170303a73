WITH staff AS (
    SELECT dept_id, dept_name, grade, salary
    FROM employees
    JOIN departments USING (dept_id)
    JOIN salary_grades ON salary BETWEEN min_salary AND max_salary
),
lines AS (
    SELECT 'detail' AS row_kind, * FROM staff
    UNION ALL SELECT 'subtotal', dept_id, dept_name, 'ALL', salary FROM staff
    UNION ALL SELECT 'total', NULL, 'ALL', 'ALL', salary FROM staff
)
SELECT row_kind, dept_id, dept_name, grade, count(*) AS headcount, avg(salary) AS avg_salary
FROM lines
GROUP BY ALL
