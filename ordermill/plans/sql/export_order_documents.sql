WITH lines AS (
    SELECT order_id, list(name ORDER BY order_item_id) AS names, sum(quantity::BIGINT * unit_price) AS billed
    FROM shop_order_items JOIN shop_products USING (product_id)
    GROUP BY order_id
),
payments AS (
    SELECT order_id, list(payment_id ORDER BY paid_at, payment_id) AS ids, sum(amount) AS paid
    FROM shop_payments
    GROUP BY order_id
)
SELECT order_id, order_date, email, coalesce(names, []) AS product_names, coalesce(ids, []) AS payment_ids,
    coalesce(billed, 0) AS order_total, coalesce(paid, 0) AS paid_total
FROM shop_orders
    JOIN shop_customers USING (customer_id)
    LEFT JOIN lines USING (order_id)
    LEFT JOIN payments USING (order_id)
