SELECT order_id, version, customer_id, order_date, product_id, quantity, unit_price
FROM customer_orders JOIN order_items USING (order_id, version)
