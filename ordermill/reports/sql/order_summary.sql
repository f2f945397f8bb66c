WITH totals AS (SELECT order_id, sum(quantity::BIGINT * unit_price) AS order_total FROM shop_order_items GROUP BY ALL)
SELECT order_id, status, name, order_total
FROM totals JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
ORDER BY order_id DESC
LIMIT 5
