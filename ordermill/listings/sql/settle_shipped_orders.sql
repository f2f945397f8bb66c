WITH ledger AS (
    SELECT o.*,
        (SELECT coalesce(sum(quantity::BIGINT * unit_price), 0) FROM shop_order_items WHERE order_id = o.order_id)
            AS billed,
        (SELECT coalesce(sum(amount), 0) FROM shop_payments WHERE order_id = o.order_id) AS paid
    FROM shop_orders o
)
SELECT order_id, billed - paid AS amount, 'on_delivery' AS method,
    if(amount < 100000000, TIMESTAMPTZ '2025-10-31 12:00:00+00', NULL) AS paid_at,
    if(amount < 100000000, 'recorded', 'type') AS outcome
FROM ledger
WHERE status = 'SHIPPED' AND amount > 0
