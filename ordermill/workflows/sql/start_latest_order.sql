SELECT order_id, customer_id, order_date, 'IN_PRODUCTION' AS status, notes, o.status AS previous_status
FROM shop_orders o
QUALIFY row_number() OVER (ORDER BY order_date DESC, order_id DESC) = 1
