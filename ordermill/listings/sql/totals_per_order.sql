SELECT order_id, sum(quantity::BIGINT * unit_price) AS order_total, count(*) AS line_count
FROM shop_order_items
GROUP BY ALL
