SELECT order_id AS cancelled_id, customer_id, TIMESTAMPTZ '2025-10-31 12:00:00+00' AS order_date,
    'PENDING' AS status, count(order_item_id) AS line_count,
    coalesce(sum(quantity::BIGINT * unit_price), 0) AS order_total
FROM shop_orders o LEFT JOIN shop_order_items USING (order_id)
WHERE o.status = 'CANCELLED'
GROUP BY order_id, customer_id
