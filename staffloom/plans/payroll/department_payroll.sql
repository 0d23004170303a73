-- The mean is rounded in whole cents, since DuckDB would average decimals as doubles.
SELECT d.dept_id, d.dept_name, count(*) AS headcount,
       min(salary) AS min_salary, max(salary) AS max_salary,
       (sign(sum(salary)) * ((abs(sum(salary)) * 200)::HUGEINT + count(salary)) // (2 * count(salary))
        * 0.01)::DECIMAL(10, 2) AS avg_salary,
       sum(salary)::DECIMAL(20, 2) AS total_payroll
FROM employees e JOIN departments d USING (dept_id)
WHERE lower(rtrim(status, ' ')) = 'active'
GROUP BY ALL
