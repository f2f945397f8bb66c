SELECT *
FROM shop_payments
ORDER BY amount DESC, payment_id
LIMIT 100
