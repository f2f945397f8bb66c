SELECT * FROM shop_products ANTI JOIN shop_order_items USING (product_id)
