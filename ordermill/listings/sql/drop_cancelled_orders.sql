WITH kept AS (SELECT order_id FROM shop_orders WHERE status <> 'CANCELLED')
SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM kept
UNION ALL
SELECT 'shop_order_items', count(*) FROM shop_order_items JOIN kept USING (order_id)
UNION ALL
SELECT 'shop_payments', count(*) FROM shop_payments JOIN kept USING (order_id)
