WITH requested AS (
    SELECT email, last(name ORDER BY seq) AS name, last(phone ORDER BY seq) AS phone,
        first(requested_at ORDER BY seq) AS created_at, max(seq) AS last_seq
    FROM customer_requests
    WHERE name IS NOT NULL AND email IS NOT NULL
    GROUP BY email
)
SELECT email, coalesce(r.name, c.name) AS name, if(r.name IS NULL, c.phone, r.phone) AS phone,
    coalesce(c.created_at, r.created_at) AS created_at, last_seq
FROM shop_customers c FULL JOIN requested r USING (email)
