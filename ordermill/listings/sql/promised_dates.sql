SELECT order_id, order_date + to_days(least(count(order_item_id), 60)::INT) AS ready_by
FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
GROUP BY order_id, order_date
