WITH active AS (SELECT * FROM employees WHERE lower(rtrim(status, ' ')) = 'active'),
totals AS (SELECT dept_id, (sum(salary) * 100)::HUGEINT AS cents, count(salary) AS n FROM active GROUP BY 1),
above AS (
    SELECT *, (salary * 100)::HUGEINT * n - cents AS excess
    FROM active JOIN totals USING (dept_id) JOIN departments USING (dept_id)
)
SELECT emp_id, grade, first_name, salary, dept_name,
       (sign(cents) * (2 * abs(cents) + n) // (2 * n) * 0.01)::DECIMAL(10, 2) AS dept_avg,
       ((2 * excess + n) // (2 * n) * 0.01)::DECIMAL(11, 2) AS above_by
FROM above LEFT JOIN salary_grades ON salary BETWEEN min_salary AND max_salary
WHERE excess > 0
