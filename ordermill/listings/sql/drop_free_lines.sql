SELECT * FROM shop_order_items WHERE unit_price = 0
