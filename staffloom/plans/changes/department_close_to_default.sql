WITH closed AS (
    SELECT dept_id FROM departments INTERSECT SELECT dept_id FROM dept_requests WHERE kind = 'close'
),
remaining AS (SELECT dept_id FROM departments EXCEPT FROM closed),
judged AS (SELECT *, coalesce(dept_id IN (FROM closed) AND 0 IN (FROM remaining), false) AS moved
           FROM employees)
SELECT emp_id, dept_id AS old_dept_id, if(moved, 0, dept_id) AS new_dept_id, moved FROM judged
