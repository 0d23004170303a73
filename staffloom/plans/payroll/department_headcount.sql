WITH counted AS (
    SELECT d.dept_id, d.dept_name, count(e.emp_id) AS headcount, count(a.emp_id) AS active_headcount,
           (sum(a.salary) * 100)::HUGEINT AS cents, count(a.salary) AS n
    FROM departments d
    LEFT JOIN employees e ON e.dept_id = d.dept_id
    LEFT JOIN employees a ON a.emp_id = e.emp_id AND lower(rtrim(a.status, ' ')) = 'active'
    GROUP BY ALL
)
SELECT dept_id, dept_name, headcount, active_headcount,
       (sign(cents) * (2 * abs(cents) + n) // (2 * n) * 0.01)::DECIMAL(10, 2) AS avg_active_salary
FROM counted
