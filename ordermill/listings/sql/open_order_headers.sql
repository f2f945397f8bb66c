SELECT * FROM shop_orders WHERE status IN ('PENDING', 'IN_PRODUCTION')
