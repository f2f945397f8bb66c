SELECT o.*
FROM shop_orders o JOIN shop_customers USING (customer_id)
WHERE email = 'counter@giftshop.example'
    AND order_date BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-10-31 00:00:00+00'
