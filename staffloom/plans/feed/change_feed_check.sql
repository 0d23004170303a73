WITH changes AS (
    SELECT DISTINCT change_id, emp_id, op,
           [UNPACK(COLUMNS('^old_')::VARCHAR)] AS claimed, [UNPACK(COLUMNS('^new_')::VARCHAR)] AS written
    FROM employee_changes
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
),
stored AS (SELECT emp_id, [UNPACK(COLUMNS(* EXCLUDE (emp_id))::VARCHAR)] AS cells FROM employees),
compared AS (
    SELECT change_id, emp_id, op, claimed,
           lag(if(op = 'DELETE', NULL, written), 1, cells) OVER (PARTITION BY emp_id ORDER BY change_id) AS actual,
           ['first_name', 'last_name', 'email', 'phone', 'job_title', 'salary', 'age', 'status', 'dept_id',
            'manager_id', 'hire_date', 'created_at'] AS names
    FROM changes LEFT JOIN stored USING (emp_id)
)
SELECT change_id, emp_id, op,
       CASE WHEN op = 'INSERT' THEN if(actual IS NULL, NULL, 'already_exists')
            WHEN actual IS NULL THEN 'does_not_exist'
            WHEN actual IS DISTINCT FROM claimed THEN 'old_values_differ' END AS problem,
       CASE WHEN problem = 'old_values_differ' THEN array_to_string(
           list_sort([names[i] FOR i IN range(1, 13) IF actual[i] IS DISTINCT FROM claimed[i]]), ','
       ) END AS differing_columns
FROM compared
WHERE problem IS NOT NULL
