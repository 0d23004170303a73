WITH checked AS (
    SELECT 'unique' AS rule_name, * FROM employees
    UNION ALL SELECT 'unique_not_null', * FROM employees WHERE phone IS NOT NULL
)
SELECT rule_name, lower(rtrim(phone, ' ')) AS phone, count(*) AS row_count, min(emp_id) AS first_emp_id
FROM checked
GROUP BY 1, 2
HAVING row_count > 1
