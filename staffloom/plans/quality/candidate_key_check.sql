WITH candidates(table_name, candidate) AS (
    VALUES ('employees', 'emp_id'), ('employees', 'email'), ('employees', 'phone'),
           ('employees', 'first_name,last_name,hire_date'),
           ('emp_projects', 'emp_id'), ('emp_projects', 'emp_id,project_id'),
           ('order_items', 'order_id,product_id'), ('order_items', 'order_id,version,product_id')
),
cells(table_name, candidate, parts) AS (
    SELECT 'employees', 'emp_id', [emp_id]::VARCHAR[] FROM employees
    UNION ALL SELECT 'employees', 'email', [lower(rtrim(email, ' '))] FROM employees
    UNION ALL SELECT 'employees', 'phone', [lower(rtrim(phone, ' '))] FROM employees
    UNION ALL SELECT 'employees', 'first_name,last_name,hire_date',
        [lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' ')), hire_date::VARCHAR] FROM employees
    UNION ALL SELECT 'emp_projects', 'emp_id', [emp_id]::VARCHAR[] FROM emp_projects
    UNION ALL SELECT 'emp_projects', 'emp_id,project_id', [emp_id, project_id]::VARCHAR[] FROM emp_projects
    UNION ALL SELECT 'order_items', 'order_id,product_id', [order_id, product_id]::VARCHAR[] FROM order_items
    UNION ALL SELECT 'order_items', 'order_id,version,product_id',
        [order_id, version, product_id]::VARCHAR[] FROM order_items
)
SELECT table_name, candidate, count(parts) AS row_count,
       count(*) FILTER (list_count(parts) < len(parts)) AS null_rows,
       count(DISTINCT parts) FILTER (list_count(parts) = len(parts)) AS distinct_values,
       distinct_values = row_count AS is_key
FROM candidates LEFT JOIN cells USING (table_name, candidate)
GROUP BY table_name, candidate
