WITH rules(table_name, rule_name) AS (
    SELECT 'departments', unnest(['pk_departments', 'uq_dept_name', 'chk_budget'])
    UNION ALL SELECT 'employees',
        unnest(['pk_employees', 'uq_email', 'chk_salary', 'chk_age', 'chk_status', 'fk_dept', 'fk_manager'])
    UNION ALL SELECT 'employee_details', unnest(['pk_employee_details', 'uq_emp', 'fk_emp'])
    UNION ALL SELECT 'projects',
        unnest(['pk_projects', 'uq_project_name', 'chk_budget', 'chk_dates', 'chk_status', 'fk_dept'])
    UNION ALL SELECT 'emp_projects', unnest(['pk_emp_projects', 'chk_role', 'fk_emp', 'fk_project'])
),
tested(table_name, passed) AS (
    SELECT 'departments', MAP {
        'pk_departments': dept_id IS NOT NULL AND count(*) OVER (PARTITION BY dept_id) = 1,
        'uq_dept_name': count(*) OVER (PARTITION BY lower(rtrim(dept_name, ' '))) = 1,
        'chk_budget': budget >= 0
    } FROM departments
    UNION ALL
    SELECT 'employees', MAP {
        'pk_employees': emp_id IS NOT NULL AND count(*) OVER (PARTITION BY emp_id) = 1,
        'uq_email': count(*) OVER (PARTITION BY lower(rtrim(email, ' '))) = 1,
        'chk_salary': salary > 0,
        'chk_age': age BETWEEN 18 AND 65,
        'chk_status': lower(rtrim(status, ' ')) IN ('active', 'inactive', 'pending'),
        'fk_dept': dept_id IS NULL OR dept_id IN (SELECT dept_id FROM departments),
        'fk_manager': manager_id IS NULL OR manager_id IN (SELECT emp_id FROM employees)
    } FROM employees
    UNION ALL
    SELECT 'employee_details', MAP {
        'pk_employee_details': detail_id IS NOT NULL AND count(*) OVER (PARTITION BY detail_id) = 1,
        'uq_emp': count(*) OVER (PARTITION BY emp_id) = 1,
        'fk_emp': emp_id IN (SELECT emp_id FROM employees)
    } FROM employee_details
    UNION ALL
    SELECT 'projects', MAP {
        'pk_projects': project_id IS NOT NULL AND count(*) OVER (PARTITION BY project_id) = 1,
        'uq_project_name': count(*) OVER (PARTITION BY lower(rtrim(project_name, ' '))) = 1,
        'chk_budget': budget >= 0,
        'chk_dates': end_date > start_date,
        'chk_status': lower(rtrim(status, ' ')) IN ('active', 'completed', 'on hold'),
        'fk_dept': dept_id IS NULL OR dept_id IN (SELECT dept_id FROM departments)
    } FROM projects
    UNION ALL
    SELECT 'emp_projects', MAP {
        'pk_emp_projects': emp_id IS NOT NULL AND project_id IS NOT NULL
                           AND count(*) OVER (PARTITION BY emp_id, project_id) = 1,
        'chk_role': lower(rtrim(role, ' ')) IN ('lead', 'senior', 'member', 'intern'),
        'fk_emp': emp_id IN (SELECT emp_id FROM employees),
        'fk_project': project_id IN (SELECT project_id FROM projects)
    } FROM emp_projects
)
SELECT table_name, rule_name, count(passed) AS rows_checked,
       count(*) FILTER (NOT passed[rule_name]) AS violating_rows, violating_rows = 0 AS trusted
FROM rules LEFT JOIN tested USING (table_name)
GROUP BY table_name, rule_name
