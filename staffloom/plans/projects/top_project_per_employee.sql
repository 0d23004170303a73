SELECT emp_id, first_name, project_id, project_name, budget
FROM employees JOIN emp_projects USING (emp_id) JOIN projects USING (project_id)
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY budget DESC NULLS LAST, project_id) = 1
