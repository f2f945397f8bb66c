WITH newest AS (
    SELECT customer_id, order_id AS target_id
    FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1
),
resolved AS (
    SELECT DISTINCT seq, CASE kind WHEN 'order' THEN order_id WHEN 'latest' THEN target_id END AS order_id,
        CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(amount AS DECIMAL(10, 2)) END AS amount,
        coalesce(method, 'card') AS method, coalesce(paid_at, requested_at) AS paid_at
    FROM payment_requests LEFT JOIN shop_customers USING (email) LEFT JOIN newest USING (customer_id)
)
SELECT * FROM resolved SEMI JOIN shop_orders USING (order_id) WHERE amount > 0
