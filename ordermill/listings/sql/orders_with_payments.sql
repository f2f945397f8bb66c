SELECT order_id, status, payment_id, amount FROM shop_orders LEFT JOIN shop_payments USING (order_id)
