WITH chosen AS (
    SELECT product_id, product_name
    FROM order_items
    WHERE product_name IS NOT NULL
    GROUP BY product_id, product_name
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product_name) = 1
)
SELECT product_id, chosen.product_name, count(DISTINCT i.product_name) AS name_variants, count(*) AS line_count
FROM order_items i LEFT JOIN chosen USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
