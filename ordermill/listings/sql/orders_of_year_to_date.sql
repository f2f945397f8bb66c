SELECT *
FROM shop_orders
WHERE order_date BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-10-31 12:00:00+00'
