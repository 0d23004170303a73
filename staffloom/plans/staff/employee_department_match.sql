SELECT e.emp_id, d.dept_id, e.first_name, d.dept_name,
       CASE WHEN e.emp_id IS NULL THEN 'department_only'
            WHEN d.dept_id IS NULL THEN 'employee_only'
            ELSE 'matched' END AS match_kind
FROM employees e FULL JOIN departments d ON d.dept_id = e.dept_id
