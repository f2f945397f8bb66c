WITH totals AS (SELECT order_id, sum(quantity::BIGINT * unit_price) AS order_total FROM shop_order_items GROUP BY ALL)
SELECT 'add_product' AS step, 'Tidewick Trivet 20cm' AS row_key, 'slate' AS label, 21.50 AS amount
UNION ALL
SELECT 'open_order', order_id, name, order_total
FROM totals JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
WHERE status IN ('PENDING', 'IN_PRODUCTION')
UNION ALL
SELECT 'start_order', order_id, 'IN_PRODUCTION', NULL
FROM shop_orders
QUALIFY row_number() OVER (ORDER BY order_date DESC, order_id DESC) = 1
UNION ALL
SELECT 'delete_customer', customer_id, email, NULL
FROM shop_customers ANTI JOIN shop_orders USING (customer_id)
WHERE customer_id IN (SELECT target FROM delete_requests WHERE kind = 'customer')
