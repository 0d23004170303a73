WITH RECURSIVE charted(emp_id, salary, bosses) AS (
    SELECT emp_id, salary, []::BIGINT[] FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.emp_id, e.salary, list_prepend(c.emp_id, c.bosses)
    FROM charted c JOIN employees e ON e.manager_id = c.emp_id
),
below AS (SELECT unnest(bosses) AS boss_id, generate_subscripts(bosses, 1) AS steps, salary FROM charted)
SELECT boss_id AS emp_id, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS total_reports,
       sum(salary)::DECIMAL(20, 2) AS team_payroll, max(steps)::INTEGER AS levels_below
FROM below
GROUP BY boss_id
