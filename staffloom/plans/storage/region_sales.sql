SELECT lower(rtrim(region, ' ')) AS region, count(*) AS order_count,
       sum(amount)::DECIMAL(20, 2) AS total_amount, avg(amount) AS avg_amount
FROM customer_orders
GROUP BY 1
