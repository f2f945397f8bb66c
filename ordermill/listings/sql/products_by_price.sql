SELECT product_id, name, base_price
FROM shop_products
ORDER BY base_price DESC, name, product_id
