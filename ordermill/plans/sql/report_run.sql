WITH ledger AS (
    SELECT o.*,
        (SELECT coalesce(sum(quantity::BIGINT * unit_price), 0) FROM shop_order_items WHERE order_id = o.order_id)
            AS billed,
        (SELECT coalesce(sum(amount), 0) FROM shop_payments WHERE order_id = o.order_id) AS paid
    FROM shop_orders o
),
revenue AS (
    SELECT strftime(paid_at, '%Y-%m') AS label, sum(amount) AS value
    FROM shop_payments
    WHERE paid_at >= TIMESTAMPTZ '2025-04-30 12:00:00+00'
    GROUP BY ALL
),
top_products AS (
    SELECT name AS label, sum(quantity)::DECIMAL(38, 2) AS value
    FROM shop_products JOIN shop_order_items USING (product_id) JOIN shop_orders USING (order_id)
    WHERE order_date BETWEEN TIMESTAMPTZ '2025-09-01 00:00:00+00' AND TIMESTAMPTZ '2025-10-31 00:00:00+00'
    GROUP BY ALL
),
backlog AS (
    SELECT order_id AS label, billed - nullif(paid, 0) AS value
    FROM ledger
    WHERE status IN ('PENDING', 'IN_PRODUCTION') AND billed > paid
)
SELECT 'revenue' AS report, *, row_number() OVER (ORDER BY label) AS position FROM revenue
UNION ALL
SELECT 'top_products', *, row_number() OVER (ORDER BY value DESC, label) FROM top_products
UNION ALL
SELECT 'backlog', *, row_number() OVER (ORDER BY value DESC NULLS FIRST, label) FROM backlog
