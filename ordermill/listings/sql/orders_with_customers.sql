SELECT order_id, order_date, name, email FROM shop_orders JOIN shop_customers USING (customer_id)
