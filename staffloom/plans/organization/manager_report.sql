SELECT e.emp_id, e.first_name || ' ' || e.last_name AS full_name, e.salary,
       coalesce(m.first_name || ' ' || m.last_name, 'No Manager') AS reports_to, m.salary AS manager_salary
FROM employees e LEFT JOIN employees m ON m.emp_id = e.manager_id
