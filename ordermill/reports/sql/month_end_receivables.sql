WITH totals AS (SELECT order_id, sum(quantity::BIGINT * unit_price) AS order_total FROM shop_order_items GROUP BY ALL),
billable AS (
    SELECT order_id, date_trunc('month', order_date) AS month, coalesce(order_total, 0) AS order_total
    FROM shop_orders LEFT JOIN totals USING (order_id)
    WHERE status <> 'CANCELLED'
),
receipts AS (
    SELECT order_id, date_trunc('month', paid_at) AS month, amount
    FROM shop_payments SEMI JOIN billable USING (order_id)
),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM (SELECT month FROM billable UNION ALL SELECT month FROM receipts)
),
debts AS (
    SELECT c.month, b.order_total - coalesce(sum(r.amount), 0) AS due
    FROM calendar c
        JOIN billable b ON b.month <= c.month
        LEFT JOIN receipts r ON r.order_id = b.order_id AND r.month <= c.month
    GROUP BY c.month, b.order_id, b.order_total
    HAVING due > 0
)
SELECT month,
    (SELECT coalesce(sum(order_total), 0) FROM billable WHERE month = c.month) AS booked,
    (SELECT coalesce(sum(amount), 0) FROM receipts WHERE month = c.month) AS collected,
    (SELECT count(*) FROM debts WHERE month = c.month) AS owing_orders,
    (SELECT coalesce(sum(due), 0) FROM debts WHERE month = c.month) AS owed
FROM calendar c
