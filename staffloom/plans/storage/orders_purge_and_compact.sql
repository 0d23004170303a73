SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_count,
       sum(amount)::DECIMAL(20, 2) AS total_amount, min(order_id) AS min_order_id,
       max(order_id) AS max_order_id
FROM customer_orders
WHERE lower(rtrim(status, ' ')) IS DISTINCT FROM 'cancelled'
GROUP BY 1
