SELECT * FROM shop_order_items
