SELECT order_item_id FROM shop_order_items
