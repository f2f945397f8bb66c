SELECT order_id, sum(quantity::BIGINT * unit_price) AS order_total, count(order_item_id) AS line_count,
    sum(amount) AS paid_total, count(payment_id) AS payment_count
FROM (FROM shop_order_items UNION ALL BY NAME FROM shop_payments)
GROUP BY order_id
HAVING line_count > 0 AND payment_count > 0
