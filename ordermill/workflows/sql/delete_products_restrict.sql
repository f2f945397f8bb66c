WITH targets AS (
    SELECT DISTINCT target AS product_id FROM delete_requests WHERE kind = 'product' AND target IS NOT NULL
)
SELECT product_id,
    CASE WHEN name IS NULL THEN 'unknown' WHEN count(order_id) > 0 THEN 'restricted' ELSE 'deleted' END AS outcome,
    count(order_id) AS line_count, count(DISTINCT order_id) AS order_count
FROM targets LEFT JOIN shop_products USING (product_id) LEFT JOIN shop_order_items USING (product_id)
GROUP BY product_id, name
