SELECT product_id, name,
    if(product_id IN (SELECT product_id FROM shop_order_items), 'restricted', 'deleted') AS outcome
FROM shop_products
WHERE created_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
