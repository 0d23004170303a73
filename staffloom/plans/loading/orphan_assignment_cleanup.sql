SELECT a.*,
       CASE WHEN p.project_id IS NOT NULL THEN 'employee' WHEN e.emp_id IS NOT NULL THEN 'project'
            ELSE 'both' END AS missing
FROM emp_projects a
LEFT JOIN employees e ON e.emp_id = a.emp_id
LEFT JOIN projects p ON p.project_id = a.project_id
WHERE e.emp_id IS NULL OR p.project_id IS NULL
