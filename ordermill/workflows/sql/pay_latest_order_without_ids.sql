WITH newest AS (
    SELECT customer_id, order_id AS target_id
    FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1
),
judged AS (
    SELECT DISTINCT r.*, target_id,
        CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(amount AS DECIMAL(10, 2)) END AS money,
        CASE WHEN name IS NULL THEN 'unknown_customer' WHEN target_id IS NULL THEN 'no_order'
            WHEN money IS NULL OR money <= 0 THEN 'bad_amount' ELSE 'recorded' END AS outcome
    FROM payment_requests r LEFT JOIN shop_customers USING (email) LEFT JOIN newest USING (customer_id)
    WHERE kind = 'latest'
),
recorded AS (
    SELECT seq, target_id AS order_id, money AS amount, coalesce(method, 'card') AS method,
        coalesce(paid_at, requested_at) AS paid_at
    FROM judged
    WHERE outcome = 'recorded'
)
SELECT * FROM (SELECT seq, outcome FROM judged) LEFT JOIN recorded USING (seq)
