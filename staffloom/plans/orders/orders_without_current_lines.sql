SELECT order_id, version, customer_id, status, amount
FROM customer_orders o
WHERE NOT EXISTS (
    SELECT 1 FROM order_items i WHERE (i.order_id = o.order_id AND i.version = o.version) IS NOT FALSE
)
