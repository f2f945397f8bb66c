SELECT * FROM shop_payments WHERE method = 'cash'
