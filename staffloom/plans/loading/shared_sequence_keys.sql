SELECT 'employees' AS table_name, emp_id AS row_id, row_number() OVER (ORDER BY emp_id) AS sequence_key
FROM employees
UNION ALL
SELECT 'customer_orders', order_id, (SELECT count(*) FROM employees) + row_number() OVER (ORDER BY order_id)
FROM customer_orders
