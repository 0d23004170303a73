WITH active AS (SELECT dept_id FROM employees WHERE lower(rtrim(status, ' ')) = 'active')
SELECT dept_id, dept_name, coalesce(dept_id NOT IN (SELECT dept_id FROM active), false) AS is_certain
FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM active WHERE active.dept_id = d.dept_id)
