SELECT order_item_id, order_date, c.name AS customer, p.name AS product, quantity
FROM shop_order_items
    JOIN shop_orders USING (order_id)
    JOIN shop_customers c USING (customer_id)
    JOIN shop_products p USING (product_id)
