WITH requested AS (
    SELECT DISTINCT dept_id,
           (SELECT count(*) FROM employees WHERE dept_id = r.dept_id) AS employee_refs,
           (SELECT count(*) FROM projects WHERE dept_id = r.dept_id) AS project_refs
    FROM dept_requests r
    WHERE kind = 'close'
)
SELECT *, CASE WHEN dept_id NOT IN (SELECT dept_id FROM departments) THEN 'unknown'
               WHEN employee_refs > 0 OR project_refs > 0 THEN 'blocked'
               ELSE 'deleted' END AS outcome
FROM requested
