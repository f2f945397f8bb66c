WITH targets AS (
    SELECT DISTINCT target AS customer_id FROM delete_requests WHERE kind = 'customer' AND target IS NOT NULL
)
SELECT customer_id,
    CASE WHEN email IS NULL THEN 'unknown' WHEN count(order_id) > 0 THEN 'restricted' ELSE 'deleted' END AS outcome,
    email, count(order_id) AS order_count
FROM targets LEFT JOIN shop_customers USING (customer_id) LEFT JOIN shop_orders USING (customer_id)
GROUP BY customer_id, email
