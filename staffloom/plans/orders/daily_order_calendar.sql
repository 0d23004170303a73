WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM customer_orders
)
SELECT calendar_date, row_number() OVER (ORDER BY calendar_date)::INTEGER AS day_no,
       date_trunc('month', calendar_date)::DATE AS month_start, count(order_id) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM days LEFT JOIN customer_orders ON order_date = calendar_date
GROUP BY calendar_date
