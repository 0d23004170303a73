WITH changes AS (SELECT DISTINCT * FROM employee_changes),
signed(weight, dept_id, salary, status) AS (
    SELECT 1, dept_id, salary, status FROM employees
    UNION ALL SELECT -1, old_dept_id, old_salary, old_status FROM changes WHERE op IN ('UPDATE', 'DELETE')
    UNION ALL SELECT 1, new_dept_id, new_salary, new_status FROM changes WHERE op IN ('UPDATE', 'INSERT')
)
SELECT dept_id, sum(weight)::BIGINT AS headcount,
       if(sum(weight) FILTER (salary IS NOT NULL) <> 0, sum(weight * salary), NULL)::DECIMAL(20, 2)
           AS total_salary,
       coalesce(sum(weight) FILTER (lower(rtrim(status, ' ')) = 'active'), 0)::BIGINT AS active_count
FROM signed
GROUP BY dept_id
HAVING headcount <> 0
