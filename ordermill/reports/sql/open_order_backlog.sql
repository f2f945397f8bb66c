WITH sums AS (
    SELECT order_id, name,
        (SELECT sum(quantity::BIGINT * unit_price) FROM shop_order_items WHERE order_id = o.order_id) AS order_total,
        (SELECT sum(amount) FROM shop_payments WHERE order_id = o.order_id) AS paid_total
    FROM shop_orders o JOIN shop_customers USING (customer_id)
    WHERE status IN ('PENDING', 'IN_PRODUCTION')
)
SELECT *, order_total - paid_total AS balance_due
FROM sums
WHERE order_total > coalesce(paid_total, 0)
ORDER BY balance_due DESC NULLS FIRST, order_id
