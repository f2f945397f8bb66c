SELECT * FROM shop_orders QUALIFY row_number() OVER (ORDER BY order_date DESC, order_id DESC) = 1
