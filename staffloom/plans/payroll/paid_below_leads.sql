WITH leads AS (
    SELECT * FROM employees
    WHERE emp_id IN (SELECT emp_id FROM emp_projects WHERE lower(rtrim(role, ' ')) = 'lead')
)
SELECT e.emp_id, e.first_name, e.salary, count(*) AS better_paid_leads,
       first(l.emp_id ORDER BY l.salary, l.emp_id) AS nearest_lead_id, min(l.salary) AS nearest_lead_salary
FROM employees e JOIN leads l ON l.dept_id = e.dept_id AND l.salary > e.salary
GROUP BY ALL
