WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || lower(trim(email, ' ')) AS contact
    FROM shop_customers
    WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT customer_id, 'phone ' || digits
    FROM (SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM shop_customers)
    WHERE length(digits) >= 7 AND digits <> repeat(digits[1], length(digits))
),
reached AS (
    SELECT customer_id, customer_id AS member FROM shop_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN contacts a ON a.customer_id = r.member JOIN contacts b USING (contact)
)
SELECT r.customer_id, first(member ORDER BY created_at, member) AS master_id, count(*) AS group_size
FROM reached r JOIN shop_customers c ON c.customer_id = r.member
GROUP BY r.customer_id
