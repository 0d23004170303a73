WITH ranked AS (
    SELECT *, (salary * 100)::HUGEINT AS own, (sum(salary) OVER department * 100)::HUGEINT AS total,
           count(salary) OVER department AS n,
           rank() OVER (department ORDER BY salary DESC NULLS LAST) AS dept_rank,
           lag(salary) OVER (department ORDER BY salary DESC NULLS LAST, emp_id) AS next_higher,
           lead(salary) OVER (department ORDER BY salary DESC NULLS LAST, emp_id) AS next_lower
    FROM employees JOIN departments USING (dept_id)
    WHERE lower(rtrim(status, ' ')) = 'active'
    WINDOW department AS (PARTITION BY dept_id)
)
SELECT emp_id, dept_name, first_name || ' ' || last_name AS full_name, salary, dept_rank,
       (sign(own * n - total) * (2 * abs(own * n - total) + n) // (2 * n) * 0.01)::DECIMAL(11, 2) AS vs_avg,
       (sign(own * total) * (2000 * abs(own) + abs(total)) // nullif(2 * abs(total), 0)
        * 0.1)::DECIMAL(15, 1) AS pct_payroll,
       next_higher, next_lower
FROM ranked
