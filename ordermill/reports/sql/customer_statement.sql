WITH totals AS (SELECT order_id, sum(quantity::BIGINT * unit_price) AS order_total FROM shop_order_items GROUP BY ALL),
entries AS (
    SELECT customer_id, 'order' AS entry_type, order_id AS entry_id, order_date AS entry_at,
        coalesce(order_total, 0) AS amount
    FROM shop_orders LEFT JOIN totals USING (order_id)
    UNION ALL
    SELECT customer_id, 'payment', payment_id, paid_at, -amount FROM shop_payments JOIN shop_orders USING (order_id)
)
SELECT customer_id, row_number() OVER account AS entry_no, entry_type, entry_id, entry_at, amount,
    sum(amount) OVER account AS balance
FROM entries
WINDOW account AS (PARTITION BY customer_id ORDER BY entry_at, entry_type = 'payment', entry_id)
