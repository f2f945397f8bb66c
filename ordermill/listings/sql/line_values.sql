SELECT order_item_id, order_id, (quantity::BIGINT * unit_price)::DECIMAL(38, 2) AS line_total FROM shop_order_items
