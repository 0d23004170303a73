WITH funded AS (SELECT dept_id FROM departments WHERE budget IS NOT NULL),
valid AS (
    SELECT DISTINCT * FROM dept_requests
    WHERE kind = 'transfer' AND amount > 0 AND dept_id IN (FROM funded) AND to_dept_id IN (FROM funded)
),
moved AS (
    SELECT dept_id, dept_name, budget AS old_budget,
           (SELECT coalesce(sum(amount), 0) FROM valid WHERE dept_id = d.dept_id)::DECIMAL(25, 2) AS debits,
           (SELECT coalesce(sum(amount), 0) FROM valid WHERE to_dept_id = d.dept_id)::DECIMAL(25, 2) AS credits
    FROM departments d
)
SELECT *, (old_budget - debits + credits)::DECIMAL(25, 2) AS new_budget,
       coalesce(new_budget < 0, false) AS overdrawn
FROM moved
