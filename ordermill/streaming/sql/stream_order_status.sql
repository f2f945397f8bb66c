WITH winners AS (
    SELECT *
    FROM status_requests
    WHERE new_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
),
board AS (
    SELECT order_id, coalesce(new_status, status) AS status, seq AS last_seq, requested_at AS changed_at
    FROM shop_orders LEFT JOIN winners USING (order_id)
)
SELECT * FROM board WHERE status IN ('PENDING', 'IN_PRODUCTION')
