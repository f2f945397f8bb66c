SELECT 'shop_orders' AS table_name, if(order_id IS NULL, 'not_null', 'primary_key') AS rule,
    'order_id' AS column_name, seq AS row_key
FROM (SELECT DISTINCT * FROM order_requests WHERE kind = 'new')
QUALIFY count(order_id) OVER (PARTITION BY order_id) <> 1
