SELECT e.emp_id, e.first_name || ' ' || e.last_name AS full_name, e.job_title, e.salary, e.hire_date,
       (2025 - year(e.hire_date))::INTEGER AS years_service, d.dept_name, d.location,
       coalesce(m.first_name || ' ' || m.last_name, 'Top') AS manager,
       (SELECT city FROM employee_details x WHERE x.emp_id = e.emp_id ORDER BY detail_id DESC LIMIT 1) AS city,
       (SELECT count(*) FROM emp_projects a WHERE a.emp_id = e.emp_id) AS project_count,
       (SELECT coalesce(sum(hours), 0) FROM emp_projects a WHERE a.emp_id = e.emp_id)::BIGINT AS total_hours,
       CASE WHEN e.salary >= 90000 THEN 'Senior' WHEN e.salary >= 70000 THEN 'Mid' ELSE 'Junior' END AS band,
       coalesce(lower(rtrim(e.status, ' ')) = 'active', false) AS is_active
FROM employees e
JOIN departments d ON d.dept_id = e.dept_id
LEFT JOIN employees m ON m.emp_id = e.manager_id
