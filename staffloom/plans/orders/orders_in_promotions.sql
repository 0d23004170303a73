SELECT order_id, promo_id, promo_name, order_date, amount
FROM customer_orders JOIN promotions ON order_date BETWEEN start_date AND end_date
