WITH requested AS (
    SELECT order_id, arg_max(new_status, seq) AS new_status
    FROM status_requests
    WHERE new_status IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, customer_id, order_date, coalesce(new_status, status) AS status, notes,
    new_status IS NOT NULL AS updated
FROM shop_orders LEFT JOIN requested USING (order_id)
