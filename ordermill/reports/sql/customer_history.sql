WITH entries AS (
    SELECT NULL AS seq, email, name, phone, created_at AS valid_from FROM shop_customers
    UNION
    SELECT seq, email, name, phone, requested_at FROM customer_requests WHERE name IS NOT NULL AND email IS NOT NULL
),
changes AS (
    SELECT *
    FROM entries
    WINDOW in_order AS (PARTITION BY email ORDER BY seq NULLS FIRST)
    QUALIFY name IS DISTINCT FROM lag(name) OVER in_order OR phone IS DISTINCT FROM lag(phone) OVER in_order
)
SELECT email, row_number() OVER in_order AS version, name, phone, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY email ORDER BY seq NULLS FIRST)
