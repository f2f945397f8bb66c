WITH moves AS (
    SELECT order_id, seq, requested_at, new_status AS to_status,
        coalesce(lag(new_status) OVER (PARTITION BY order_id ORDER BY seq), status) AS from_status
    FROM (SELECT DISTINCT * FROM status_requests WHERE new_status IS NOT NULL) JOIN shop_orders USING (order_id)
    QUALIFY from_status <> to_status
),
waits AS (
    SELECT *, epoch_us(requested_at) - epoch_us(lag(requested_at) OVER (PARTITION BY order_id ORDER BY seq)) AS wait
    FROM moves
)
SELECT from_status, to_status, count(*) AS move_count, count(DISTINCT order_id) AS order_count,
    avg(wait) / 3600e6 AS mean_hours, max(wait) / 3600e6 AS max_hours
FROM waits
GROUP BY ALL
