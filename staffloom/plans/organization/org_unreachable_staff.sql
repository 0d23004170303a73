WITH RECURSIVE above(emp_id, boss_id) AS (
    SELECT emp_id, manager_id FROM employees WHERE manager_id IS NOT NULL
    UNION
    SELECT a.emp_id, b.manager_id
    FROM above a JOIN employees b ON b.emp_id = a.boss_id
    WHERE b.manager_id IS NOT NULL
)
SELECT emp_id, 'missing_manager' AS cause, boss_id AS blocker_id
FROM above
WHERE boss_id NOT IN (SELECT emp_id FROM employees)
UNION ALL
SELECT emp_id, CASE WHEN bool_or(boss_id = emp_id) THEN 'in_cycle' ELSE 'below_cycle' END, min(boss_id)
FROM above
WHERE boss_id IN (SELECT emp_id FROM above WHERE boss_id = emp_id)
GROUP BY emp_id
