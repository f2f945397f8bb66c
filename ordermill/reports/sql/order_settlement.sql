WITH totals AS (SELECT order_id, sum(quantity::BIGINT * unit_price) AS order_total FROM shop_order_items GROUP BY ALL),
progress AS (
    SELECT *, row_number() OVER in_time AS payments_needed, sum(amount) OVER in_time AS paid
    FROM shop_payments
    WINDOW in_time AS (PARTITION BY order_id ORDER BY paid_at, payment_id)
)
SELECT o.order_id, order_total, payment_id, paid_at AS settled_at, payments_needed,
    (paid_at::DATE - order_date::DATE)::INT AS days_to_settle
FROM shop_orders o
    JOIN totals USING (order_id)
    LEFT JOIN progress p ON p.order_id = o.order_id AND paid >= order_total AND paid - amount < order_total
WHERE order_total > 0
