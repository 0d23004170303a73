SELECT order_id, version, product_id, count(*) AS row_count,
       count(DISTINCT (product_name, quantity, unit_price)) AS distinct_rows,
       order_id IS NULL OR version IS NULL OR product_id IS NULL AS has_null
FROM order_items
GROUP BY order_id, version, product_id
HAVING row_count > 1 OR has_null
