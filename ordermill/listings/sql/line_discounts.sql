SELECT order_item_id, (quantity::BIGINT * (base_price - unit_price))::DECIMAL(38, 2) AS discount
FROM shop_order_items JOIN shop_products USING (product_id)
