SELECT l.*
FROM shop_order_items l JOIN shop_products USING (product_id)
WHERE name = 'Pebblet Gift Tag 5cm'
