WITH folders AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS row_count,
           min(order_id) AS min_order_id, max(order_id) AS max_order_id
    FROM customer_orders
    GROUP BY 1
),
counted AS (
    SELECT *, (SELECT count(*) - 1 FROM folders other
               WHERE other.min_order_id <= f.max_order_id AND f.min_order_id <= other.max_order_id
              ) AS overlapping_folders
    FROM folders f
)
SELECT *, 100 * count(*) FILTER (overlapping_folders > 0) OVER () / count(*) OVER () AS disorder_pct,
       CASE WHEN disorder_pct > 30 THEN 'REBUILD' WHEN disorder_pct > 10 THEN 'REORGANIZE' ELSE 'OK' END
           AS advice
FROM counted
