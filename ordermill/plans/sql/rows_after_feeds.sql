WITH requested AS (
    SELECT email, last(name ORDER BY seq) AS name, last(phone ORDER BY seq) AS phone,
        first(requested_at ORDER BY seq) AS created_at, max(seq) AS last_seq
    FROM customer_requests
    WHERE name IS NOT NULL AND email IS NOT NULL
    GROUP BY email
), statuses AS (
    SELECT order_id, arg_max(new_status, seq) AS new_status, max(seq) AS last_seq
    FROM status_requests
    WHERE new_status IS NOT NULL
    GROUP BY order_id
)
SELECT 'shop_customers' AS table_name, email AS row_key, customer_id, coalesce(r.name, c.name) AS name,
    if(r.name IS NULL, c.phone, r.phone) AS phone, coalesce(c.created_at, r.created_at) AS created_at,
    NULL::VARCHAR AS status, last_seq
FROM shop_customers c FULL JOIN requested r USING (email)
UNION ALL
SELECT 'shop_orders', order_id, customer_id, NULL, NULL, NULL, coalesce(new_status, status), last_seq
FROM shop_orders LEFT JOIN statuses USING (order_id)
