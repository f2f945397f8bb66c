SELECT status, coalesce(sum(quantity::BIGINT * unit_price), 0) AS billed_total, coalesce(sum(amount), 0) AS paid_total
FROM (FROM shop_order_items UNION ALL BY NAME FROM shop_payments) JOIN shop_orders USING (order_id)
GROUP BY status
