WITH judged AS (
    SELECT DISTINCT r.*,
        CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(amount AS DECIMAL(10, 2)) END AS money,
        CASE WHEN money IS NULL OR money <= 0 THEN 'bad_amount' WHEN status IS NULL THEN 'unknown_order'
            ELSE 'recorded' END AS outcome
    FROM payment_requests r LEFT JOIN shop_orders USING (order_id)
    WHERE kind = 'order'
),
recorded AS (
    SELECT seq, order_id, money AS amount, coalesce(method, 'card') AS method,
        coalesce(paid_at, requested_at) AS paid_at
    FROM judged
    WHERE outcome = 'recorded'
)
SELECT * FROM (SELECT seq, outcome FROM judged) LEFT JOIN recorded USING (seq)
