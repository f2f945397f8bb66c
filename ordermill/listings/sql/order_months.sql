SELECT order_id, date_trunc('month', order_date) AS month FROM shop_orders
