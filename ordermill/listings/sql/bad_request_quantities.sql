SELECT DISTINCT 'shop_order_items' AS table_name, if(quantity IS NULL, 'not_null', 'check') AS rule,
    'quantity' AS column_name, seq AS row_key
FROM order_requests
WHERE quantity IS NULL OR quantity < 1
