SELECT name, sum(quantity)::BIGINT AS qty_sold
FROM shop_products JOIN shop_order_items USING (product_id) JOIN shop_orders USING (order_id)
WHERE order_date >= TIMESTAMPTZ '2025-08-02 12:00:00+00'
GROUP BY ALL
ORDER BY qty_sold DESC, name
