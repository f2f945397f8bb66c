WITH requested AS (
    SELECT email, first(name ORDER BY seq) AS name, last(phone ORDER BY seq) AS phone
    FROM customer_requests
    WHERE name IS NOT NULL AND email IS NOT NULL
    GROUP BY email
)
SELECT email, coalesce(c.name, r.name) AS name, r.phone,
    coalesce(created_at, TIMESTAMPTZ '2025-10-31 12:00:00+00') AS created_at,
    if(customer_id IS NULL, 'inserted', 'updated') AS action
FROM requested r LEFT JOIN shop_customers c USING (email)
