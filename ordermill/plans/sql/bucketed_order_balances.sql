WITH ledger AS (
    SELECT o.*,
        (SELECT coalesce(sum(quantity::BIGINT * unit_price), 0) FROM shop_order_items WHERE order_id = o.order_id)
            AS billed,
        (SELECT coalesce(sum(amount), 0) FROM shop_payments WHERE order_id = o.order_id) AS paid
    FROM shop_orders o
)
SELECT order_id, status, billed AS order_total,
    (SELECT count(*) FROM shop_payments WHERE order_id = ledger.order_id) AS payment_count,
    paid AS paid_total, billed - paid AS balance_due,
    CASE WHEN paid > billed THEN 'overpaid' WHEN paid = billed THEN 'settled' WHEN paid = 0 THEN 'unpaid'
        ELSE 'part_paid' END AS payment_state
FROM ledger
