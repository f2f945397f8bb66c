SELECT seq, name, email, phone, TIMESTAMPTZ '2025-10-31 12:00:00+00' AS created_at
FROM customer_requests ANTI JOIN shop_customers USING (email)
WHERE name IS NOT NULL AND email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq) = 1
