WITH sales AS (
    SELECT year(order_date)::INTEGER AS order_year, lower(rtrim(region, ' ')) AS region,
           lower(rtrim(status, ' ')) AS status, amount
    FROM customer_orders
)
SELECT grouping(order_year, region, status)::INTEGER AS rolled_up, order_year, region, status,
       count(*) AS order_count, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM sales
GROUP BY CUBE (order_year, region, status)
HAVING count(*) > 0
