SELECT month, sum(amount) AS revenue
FROM (SELECT *, date_trunc('month', paid_at) AS month FROM shop_payments)
WHERE paid_at >= TIMESTAMPTZ '2025-04-30 12:00:00+00'
GROUP BY month
ORDER BY month
