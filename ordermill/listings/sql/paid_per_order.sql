SELECT order_id, coalesce(sum(amount), 0) AS paid_total
FROM shop_orders LEFT JOIN shop_payments USING (order_id)
GROUP BY order_id
