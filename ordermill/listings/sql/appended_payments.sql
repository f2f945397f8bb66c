SELECT * FROM shop_payments
