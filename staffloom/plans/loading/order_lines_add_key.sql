SELECT *, CASE WHEN version IS NULL OR product_id IS NULL THEN 'null_key'
               WHEN order_id NOT IN (SELECT order_id FROM customer_orders) THEN 'orphan'
               WHEN count(*) OVER (PARTITION BY order_id, version, product_id) > 1 THEN 'conflict'
               ELSE 'kept' END AS outcome
FROM (SELECT *, count(*) AS row_count FROM order_items GROUP BY ALL)
