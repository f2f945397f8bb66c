SELECT order_id, 'unknown_status' AS warning
FROM shop_orders
WHERE status NOT IN ('PENDING', 'IN_PRODUCTION', 'SHIPPED', 'CANCELLED')
UNION
SELECT order_id, 'no_lines' FROM shop_orders ANTI JOIN shop_order_items USING (order_id)
UNION
SELECT order_id, 'post_dated' FROM shop_orders WHERE order_date > TIMESTAMPTZ '2025-10-31 12:00:00+00'
UNION
SELECT order_id, 'older_than_customer'
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE order_date < created_at
UNION
SELECT order_id, 'paid_before_ordered' FROM shop_orders JOIN shop_payments USING (order_id) WHERE paid_at < order_date
UNION
SELECT order_id, 'cancelled_but_paid' FROM shop_orders JOIN shop_payments USING (order_id) WHERE status = 'CANCELLED'
