SELECT g.grade, g.label, count(DISTINCT e.emp_id) AS people, count(e.emp_id) AS employee_rows,
       (sum(a.hours) // count(a.hours))::BIGINT AS avg_project_hours
FROM salary_grades g
LEFT JOIN employees e
       ON e.salary BETWEEN g.min_salary AND g.max_salary AND lower(rtrim(e.status, ' ')) = 'active'
LEFT JOIN emp_projects a ON a.emp_id = e.emp_id
GROUP BY ALL
