SELECT *
FROM (
    SELECT 'shop_orders' AS table_name, order_id AS row_id, order_id, NULL::DECIMAL(38, 2) AS value FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', order_item_id, order_id, quantity::BIGINT * unit_price FROM shop_order_items
    UNION ALL
    SELECT 'shop_payments', payment_id, order_id, amount FROM shop_payments
)
WHERE order_id IN (SELECT target FROM delete_requests WHERE kind = 'order')
