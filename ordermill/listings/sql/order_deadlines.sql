SELECT order_id, order_date + INTERVAL 14 DAYS AS pay_by, order_date + INTERVAL 1 MONTH AS return_by
FROM shop_orders
