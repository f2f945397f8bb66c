WITH spaced AS (
    SELECT *, epoch_us(requested_at) - epoch_us(lag(requested_at) OVER in_time) AS pause
    FROM (SELECT DISTINCT * FROM order_requests WHERE email IS NOT NULL)
    WINDOW in_time AS (PARTITION BY email ORDER BY requested_at, seq)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY email ORDER BY requested_at, seq) AS visit
    FROM spaced
)
SELECT email, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS request_count,
    sum(if(quantity > 0, quantity, 0))::BIGINT AS units
FROM numbered
GROUP BY email, visit
