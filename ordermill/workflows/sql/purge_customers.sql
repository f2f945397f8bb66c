WITH lines AS (SELECT customer_id FROM shop_order_items JOIN shop_orders USING (order_id)),
payments AS (SELECT customer_id, amount FROM shop_payments JOIN shop_orders USING (order_id))
SELECT customer_id,
    (SELECT count(*) FROM shop_orders WHERE customer_id = c.customer_id) AS orders_deleted,
    (SELECT count(*) FROM lines WHERE customer_id = c.customer_id) AS lines_deleted,
    (SELECT count(*) FROM payments WHERE customer_id = c.customer_id) AS payments_deleted,
    (SELECT coalesce(sum(amount), 0) FROM payments WHERE customer_id = c.customer_id) AS amount_deleted
FROM shop_customers c
WHERE customer_id IN (SELECT target FROM delete_requests WHERE kind = 'customer')
