WITH RECURSIVE people AS (SELECT * FROM employees WHERE lower(rtrim(status, ' ')) = 'active'),
lines(emp_id, names) AS (
    SELECT emp_id, [first_name] FROM people WHERE manager_id IS NULL
    UNION ALL
    SELECT p.emp_id, list_append(l.names, p.first_name) FROM lines l JOIN people p ON p.manager_id = l.emp_id
)
SELECT emp_id, len(names)::INTEGER AS depth, repeat('  ', depth - 1) || first_name AS chart_label, salary,
       substr(array_to_string(names, ' > '), 1, 500) AS path
FROM lines JOIN people USING (emp_id)
