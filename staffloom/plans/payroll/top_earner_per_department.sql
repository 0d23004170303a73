SELECT d.dept_id, d.dept_name, best.emp_id, coalesce(best.first_name, 'No employees') AS top_earner,
       best.salary
FROM departments d
LEFT JOIN LATERAL (
    SELECT * FROM employees e
    WHERE e.dept_id = d.dept_id AND lower(rtrim(e.status, ' ')) = 'active'
    ORDER BY salary DESC NULLS LAST, emp_id
    LIMIT 1
) best ON true
