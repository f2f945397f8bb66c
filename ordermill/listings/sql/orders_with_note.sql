SELECT order_id, email, order_date, status
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE notes = 'Livraison à l''atelier'
    AND status IN ('PENDING', 'SHIPPED')
    AND order_date BETWEEN TIMESTAMPTZ '2023-06-01 00:00:00+00' AND TIMESTAMPTZ '2025-10-31 00:00:00+00'
