SELECT 'year' AS lookup_name, * FROM customer_orders WHERE year(order_date) = 2024
UNION ALL SELECT 'small', * FROM customer_orders WHERE amount <= 100
UNION ALL SELECT 'year_large', * FROM customer_orders WHERE year(order_date) = 2024 AND amount > 100
