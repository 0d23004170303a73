WITH tested(table_name, row_key, passed) AS (
    SELECT 'departments', dept_id::VARCHAR, MAP {'chk_budget': budget >= 0} FROM departments
    UNION ALL
    SELECT 'employees', emp_id::VARCHAR, MAP {
        'chk_salary': salary > 0,
        'chk_age': age BETWEEN 18 AND 65,
        'chk_status': lower(rtrim(status, ' ')) IN ('active', 'inactive', 'pending'),
        'fk_dept': dept_id IS NULL OR dept_id IN (SELECT dept_id FROM departments),
        'fk_manager': manager_id IS NULL OR manager_id IN (SELECT emp_id FROM employees)
    } FROM employees
    UNION ALL
    SELECT 'projects', project_id::VARCHAR, MAP {
        'chk_budget': budget >= 0,
        'chk_dates': end_date > start_date,
        'chk_status': lower(rtrim(status, ' ')) IN ('active', 'completed', 'on hold'),
        'fk_dept': dept_id IS NULL OR dept_id IN (SELECT dept_id FROM departments)
    } FROM projects
    UNION ALL
    SELECT 'emp_projects', emp_id || ':' || project_id, MAP {
        'chk_role': lower(rtrim(role, ' ')) IN ('lead', 'senior', 'member', 'intern'),
        'fk_emp': emp_id IN (SELECT emp_id FROM employees),
        'fk_project': project_id IN (SELECT project_id FROM projects)
    } FROM emp_projects
),
results AS (SELECT table_name, row_key, unnest(map_entries(passed), recursive := true) FROM tested)
SELECT table_name, key AS rule_name, if(starts_with(key, 'fk_'), 'foreign_key', 'check') AS kind, row_key
FROM results
WHERE NOT value
