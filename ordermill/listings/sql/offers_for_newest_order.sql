SELECT (SELECT last(order_id ORDER BY order_date, order_id) FROM shop_orders) AS order_id,
    product_id, base_price AS unit_price
FROM shop_products
WHERE is_customizable AND EXISTS (FROM shop_orders)
