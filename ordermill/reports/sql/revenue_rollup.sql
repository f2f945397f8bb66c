WITH local AS (
    SELECT order_id, amount, lower(trim(method, ' ')) AS kind,
        strftime(paid_at AT TIME ZONE 'America/Chicago', '%Y-%m') AS month, left(month, 4) AS year
    FROM shop_payments
)
SELECT coalesce(month, year, 'all') AS period, coalesce(kind, 'ALL') AS method,
    count(*) AS payment_count, count(DISTINCT order_id) AS order_count, sum(amount) AS revenue
FROM local
GROUP BY ROLLUP (year, month), ROLLUP (kind)
HAVING count(*) > 0
