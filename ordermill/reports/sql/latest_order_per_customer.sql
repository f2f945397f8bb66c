SELECT customer_id, email, order_id, order_date, status
FROM shop_customers JOIN shop_orders USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1
