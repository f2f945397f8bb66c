SELECT *
FROM shop_products ANTI JOIN shop_order_items USING (product_id)
WHERE name IN (SELECT target FROM delete_requests WHERE kind = 'product_name')
