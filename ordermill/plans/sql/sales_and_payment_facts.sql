SELECT 'sale' AS fact, order_item_id AS row_id, order_id, status, order_date::DATE AS day, customer_id, product_id,
    quantity, (quantity::BIGINT * unit_price)::DECIMAL(38, 2) AS amount
FROM shop_order_items JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'payment', payment_id, order_id, status, paid_at::DATE, customer_id, NULL, NULL, amount
FROM shop_payments JOIN shop_orders USING (order_id)
