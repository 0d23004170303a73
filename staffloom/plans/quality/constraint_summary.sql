WITH rules(table_name, kind, rule_count) AS (
    VALUES ('departments', 'unique', 1), ('departments', 'check', 1),
           ('employees', 'unique', 1), ('employees', 'foreign_key', 2), ('employees', 'check', 3),
           ('projects', 'unique', 1), ('projects', 'foreign_key', 1), ('projects', 'check', 3),
           ('emp_projects', 'foreign_key', 2), ('emp_projects', 'check', 1)
),
tested(table_name, passed) AS (
    SELECT 'departments', MAP {
        'unique': count(*) OVER (PARTITION BY lower(rtrim(dept_name, ' '))) = 1,
        'check': budget >= 0
    } FROM departments
    UNION ALL
    SELECT 'employees', MAP {
        'unique': count(*) OVER (PARTITION BY lower(rtrim(email, ' '))) = 1,
        'foreign_key': (dept_id IS NULL OR dept_id IN (SELECT dept_id FROM departments))
                       AND (manager_id IS NULL OR manager_id IN (SELECT emp_id FROM employees)),
        'check': salary > 0 AND age BETWEEN 18 AND 65
                 AND lower(rtrim(status, ' ')) IN ('active', 'inactive', 'pending')
    } FROM employees
    UNION ALL
    SELECT 'projects', MAP {
        'unique': count(*) OVER (PARTITION BY lower(rtrim(project_name, ' '))) = 1,
        'foreign_key': dept_id IS NULL OR dept_id IN (SELECT dept_id FROM departments),
        'check': budget >= 0 AND end_date > start_date
                 AND lower(rtrim(status, ' ')) IN ('active', 'completed', 'on hold')
    } FROM projects
    UNION ALL
    SELECT 'emp_projects', MAP {
        'foreign_key': emp_id IN (SELECT emp_id FROM employees)
                       AND project_id IN (SELECT project_id FROM projects),
        'check': lower(rtrim(role, ' ')) IN ('lead', 'senior', 'member', 'intern')
    } FROM emp_projects
)
SELECT table_name, kind, rule_count, count(passed) AS rows_checked,
       count(*) FILTER (NOT passed[kind]) AS violating_rows, violating_rows = 0 AS trusted
FROM rules LEFT JOIN tested USING (table_name)
GROUP BY table_name, kind, rule_count
