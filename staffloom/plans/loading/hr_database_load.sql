WITH good_departments AS (SELECT * FROM departments WHERE (budget >= 0) IS NOT FALSE),
good_employees AS (
    SELECT * FROM employees
    WHERE (salary > 0 AND age BETWEEN 18 AND 65
           AND lower(rtrim(status, ' ')) IN ('active', 'inactive', 'pending')) IS NOT FALSE
      AND (dept_id IS NULL OR dept_id IN (SELECT dept_id FROM good_departments))
      AND emp_id IN (SELECT min(emp_id) FROM employees GROUP BY lower(rtrim(email, ' ')))
),
good_details AS (
    SELECT * FROM employee_details
    WHERE emp_id IN (SELECT emp_id FROM good_employees)
      AND detail_id IN (SELECT max(detail_id) FROM employee_details GROUP BY emp_id)
),
good_projects AS (
    SELECT * FROM projects
    WHERE (budget >= 0 AND end_date > start_date
           AND lower(rtrim(status, ' ')) IN ('active', 'completed', 'on hold')) IS NOT FALSE
      AND (dept_id IS NULL OR dept_id IN (SELECT dept_id FROM good_departments))
),
good_assignments AS (
    SELECT * FROM emp_projects
    WHERE (lower(rtrim(role, ' ')) IN ('lead', 'senior', 'member', 'intern')) IS NOT FALSE
      AND emp_id IN (SELECT emp_id FROM good_employees)
      AND project_id IN (SELECT project_id FROM good_projects)
),
counts(table_name, rows_read, rows_loaded) AS (
    SELECT 'departments', (SELECT count(*) FROM departments), count(*) FROM good_departments
    UNION ALL SELECT 'employees', (SELECT count(*) FROM employees), count(*) FROM good_employees
    UNION ALL SELECT 'employee_details', (SELECT count(*) FROM employee_details), count(*) FROM good_details
    UNION ALL SELECT 'projects', (SELECT count(*) FROM projects), count(*) FROM good_projects
    UNION ALL SELECT 'emp_projects', (SELECT count(*) FROM emp_projects), count(*) FROM good_assignments
)
SELECT *, rows_read - rows_loaded AS rows_rejected FROM counts
