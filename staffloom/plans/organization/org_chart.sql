WITH RECURSIVE people AS (SELECT *, first_name || ' ' || last_name AS name FROM employees),
lines(emp_id, names) AS (
    SELECT emp_id, [name] FROM people WHERE manager_id IS NULL
    UNION ALL
    SELECT p.emp_id, list_append(l.names, p.name) FROM lines l JOIN people p ON p.manager_id = l.emp_id
)
SELECT emp_id, (len(names) - 1)::INTEGER AS depth, repeat('  ', depth) || name AS chart_label, job_title,
       substr(array_to_string(names, ' → '), 1, 500) AS path
FROM lines JOIN people USING (emp_id)
