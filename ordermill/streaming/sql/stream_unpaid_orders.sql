SELECT order_id, customer_id, order_date, order_date + INTERVAL 168 HOURS AS due_at
FROM shop_orders o
WHERE status <> 'CANCELLED' AND NOT EXISTS (
    FROM shop_payments
    WHERE order_id = o.order_id
        AND paid_at BETWEEN order_date - INTERVAL 24 HOURS AND order_date + INTERVAL 168 HOURS
)
