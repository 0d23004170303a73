WITH assigned AS (
    SELECT emp_id, string_agg(project_id::VARCHAR, ',' ORDER BY project_id) AS ids FROM emp_projects GROUP BY 1
)
SELECT emp_id,
       '{"emp_id":' || emp_id
       || ',"name":' || to_json(first_name || ' ' || last_name)
       || ',"salary":' || coalesce(salary::VARCHAR, 'null')
       || ',"hire_date":' || coalesce('"' || hire_date || '"', 'null')
       || ',"department":' || coalesce(to_json(dept_name)::VARCHAR, 'null')
       || ',"projects":[' || coalesce(ids, '') || ']}' AS document
FROM employees LEFT JOIN departments USING (dept_id) LEFT JOIN assigned USING (emp_id)
