WITH keys(table_name, id) AS (
    SELECT 'employees', emp_id FROM employees
    UNION ALL SELECT 'projects', project_id FROM projects
    UNION ALL SELECT 'customer_orders', order_id FROM customer_orders
),
steps AS (SELECT *, id - lag(id) OVER (PARTITION BY table_name ORDER BY id) - 1 AS skipped FROM keys)
SELECT table_name, count(id) AS row_count, min(id) AS first_key, max(id) AS last_key,
       coalesce(max(id), 0) + 1 AS next_key, coalesce(sum(skipped), 0)::BIGINT AS unused_keys,
       count(*) FILTER (skipped > 0) AS gap_count
FROM (VALUES ('employees'), ('projects'), ('customer_orders')) t(table_name) LEFT JOIN steps USING (table_name)
GROUP BY table_name
