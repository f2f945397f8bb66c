WITH ledger AS (
    SELECT o.*,
        (SELECT coalesce(sum(quantity::BIGINT * unit_price), 0) FROM shop_order_items WHERE order_id = o.order_id)
            AS billed,
        (SELECT coalesce(sum(amount), 0) FROM shop_payments WHERE order_id = o.order_id) AS paid
    FROM shop_orders o
),
requested AS (
    SELECT DISTINCT seq, order_id,
        CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(amount AS DECIMAL(10, 2)) END AS money
    FROM payment_requests
    WHERE kind = 'order' AND money > 0
)
SELECT order_id, billed AS order_total, paid + coalesce(sum(money), 0) AS paid_total,
    billed - paid_total AS balance_due, count(money) AS new_payments
FROM ledger LEFT JOIN requested USING (order_id)
GROUP BY order_id, billed, paid
