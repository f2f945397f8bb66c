SELECT name, sum(quantity)::BIGINT AS qty_sold
FROM shop_products JOIN shop_order_items USING (product_id) JOIN shop_orders USING (order_id)
WHERE order_date BETWEEN TIMESTAMPTZ '2025-09-01 00:00:00+00' AND TIMESTAMPTZ '2025-10-31 00:00:00+00'
GROUP BY ALL
ORDER BY qty_sold DESC, name
