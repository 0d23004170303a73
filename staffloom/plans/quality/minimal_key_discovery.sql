-- Every set of columns is tried. A bit of left_out is set for each column that the set lacks, the last column lowest.
WITH groups(table_name, names, left_out, size, nulls) AS (
    SELECT 'departments', ['budget', 'dept_id', 'dept_name', 'location'],
           grouping(budget, dept_id, dept_name, location), count(*),
           [budget IS NULL, dept_id IS NULL, dept_name IS NULL, location IS NULL]
    FROM (
        SELECT DISTINCT * REPLACE (lower(rtrim(dept_name, ' ')) AS dept_name, lower(rtrim(location, ' ')) AS location)
        FROM departments
    )
    GROUP BY CUBE (budget, dept_id, dept_name, location)
    UNION ALL
    SELECT 'projects', ['budget', 'dept_id', 'end_date', 'project_id', 'project_name', 'start_date', 'status'],
           grouping(budget, dept_id, end_date, project_id, project_name, start_date, status), count(*),
           [budget IS NULL, dept_id IS NULL, end_date IS NULL, project_id IS NULL, project_name IS NULL,
            start_date IS NULL, status IS NULL]
    FROM (
        SELECT DISTINCT * REPLACE (lower(rtrim(project_name, ' ')) AS project_name, lower(rtrim(status, ' ')) AS status)
        FROM projects
    )
    GROUP BY CUBE (budget, dept_id, end_date, project_id, project_name, start_date, status)
    UNION ALL
    SELECT 'emp_projects', ['emp_id', 'hours', 'joined_at', 'project_id', 'role'],
           grouping(emp_id, hours, joined_at, project_id, role), count(*),
           [emp_id IS NULL, hours IS NULL, joined_at IS NULL, project_id IS NULL, role IS NULL]
    FROM (SELECT DISTINCT * REPLACE (lower(rtrim(role, ' ')) AS role) FROM emp_projects)
    GROUP BY CUBE (emp_id, hours, joined_at, project_id, role)
    UNION ALL
    SELECT 'order_items', ['order_id', 'product_id', 'product_name', 'quantity', 'unit_price', 'version'],
           grouping(order_id, product_id, product_name, quantity, unit_price, version), count(*),
           [order_id IS NULL, product_id IS NULL, product_name IS NULL, quantity IS NULL, unit_price IS NULL,
            version IS NULL]
    FROM (SELECT DISTINCT * REPLACE (lower(rtrim(product_name, ' ')) AS product_name) FROM order_items)
    GROUP BY CUBE (order_id, product_id, product_name, quantity, unit_price, version)
),
sets AS (
    SELECT table_name, names, size AS distinct_rows, unnest(range(left_out)) AS left_out
    FROM groups
    WHERE left_out = (1 << len(names)) - 1
),
unique_sets AS (
    SELECT table_name, s.names, left_out, distinct_rows,
           coalesce(max(list_sum(nulls::INT[])) > bit_count(left_out), false) AS has_null
    FROM sets s LEFT JOIN groups USING (table_name, left_out)
    GROUP BY table_name, s.names, left_out, distinct_rows
    HAVING coalesce(max(size), 0) < 2
)
SELECT table_name,
       array_to_string([names[i + 1] FOR i IN range(len(names)) IF (left_out >> (len(names) - 1 - i)) & 1 = 0], ',')
           AS key_columns,
       (len(names) - bit_count(left_out))::INT AS column_count, has_null, distinct_rows
FROM unique_sets u
WHERE NOT EXISTS (
    SELECT 1 FROM unique_sets part
    WHERE part.table_name = u.table_name AND part.left_out > u.left_out AND part.left_out & u.left_out = u.left_out
)
