WITH ledger AS (
    SELECT o.*,
        (SELECT coalesce(sum(quantity::BIGINT * unit_price), 0) FROM shop_order_items WHERE order_id = o.order_id)
            AS billed,
        (SELECT coalesce(sum(amount), 0) FROM shop_payments WHERE order_id = o.order_id) AS paid
    FROM shop_orders o
)
SELECT order_id, paid - billed AS refund FROM ledger WHERE paid > billed
