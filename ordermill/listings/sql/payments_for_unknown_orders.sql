SELECT DISTINCT 'shop_payments' AS table_name, 'foreign_key' AS rule, 'order_id' AS column_name, seq AS row_key
FROM payment_requests
WHERE kind = 'order' AND order_id NOT IN (SELECT order_id FROM shop_orders)
