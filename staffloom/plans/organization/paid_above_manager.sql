SELECT e.emp_id, e.first_name, e.salary, e.manager_id, m.first_name AS manager_name,
       m.salary AS manager_salary
FROM employees e JOIN employees m ON m.emp_id = e.manager_id
WHERE e.salary > m.salary
