SELECT order_id, 999 + row_number() OVER (ORDER BY order_date, order_id) AS new_order_id,
       (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id) AS lines_rekeyed
FROM customer_orders o
