WITH ledger AS (
    SELECT o.*,
        (SELECT coalesce(sum(quantity::BIGINT * unit_price), 0) FROM shop_order_items WHERE order_id = o.order_id)
            AS billed,
        (SELECT coalesce(sum(amount), 0) FROM shop_payments WHERE order_id = o.order_id) AS paid
    FROM shop_orders o
)
SELECT customer_id, name, count(order_id) AS order_count,
    count(*) FILTER (status IN ('PENDING', 'IN_PRODUCTION')) AS open_count,
    coalesce(sum(billed), 0) AS billed_total, coalesce(sum(paid), 0) AS paid_total,
    min(order_date) AS first_order_at, max(order_date) AS last_order_at
FROM shop_customers LEFT JOIN ledger USING (customer_id)
GROUP BY ALL
