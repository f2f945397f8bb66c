SELECT order_id, payment_id, amount, method, paid_at
FROM shop_payments
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY paid_at DESC, payment_id DESC) = 1
