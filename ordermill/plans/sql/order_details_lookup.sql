WITH wanted AS (
    (SELECT order_id FROM shop_orders ORDER BY order_date DESC, order_id DESC LIMIT 1)
    UNION
    (SELECT order_id FROM shop_payments ORDER BY amount DESC, order_id DESC LIMIT 1)
)
SELECT 'shop_order_items' AS table_name, order_item_id AS row_id, order_id, product_id, quantity,
    NULL::TIMESTAMPTZ AS paid_at, (quantity::BIGINT * unit_price)::DECIMAL(38, 2) AS value
FROM shop_order_items JOIN wanted USING (order_id)
UNION ALL
SELECT 'shop_payments', payment_id, order_id, NULL, NULL, paid_at, amount
FROM shop_payments JOIN wanted USING (order_id)
