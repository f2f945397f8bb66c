SELECT * FROM shop_payments WHERE paid_at >= TIMESTAMPTZ '2025-10-01 12:00:00+00'
