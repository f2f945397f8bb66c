WITH backdated AS (
    SELECT DISTINCT seq, paid_at,
        CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(amount AS DECIMAL(10, 2)) END AS added
    FROM payment_requests SEMI JOIN shop_orders USING (order_id)
    WHERE kind = 'order' AND paid_at IS NOT NULL AND added > 0
)
SELECT date_trunc('month', paid_at) AS month, coalesce(sum(amount), 0) AS revenue_before,
    count(added) AS added_payments, coalesce(sum(added), 0) AS added_amount,
    revenue_before + added_amount AS revenue_after
FROM (FROM shop_payments UNION ALL BY NAME FROM backdated)
GROUP BY month
