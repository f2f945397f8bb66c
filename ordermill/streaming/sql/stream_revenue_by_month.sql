SELECT date_trunc('month', paid_at) AS month, method, count(*) AS payment_count, sum(amount) AS revenue
FROM shop_payments
GROUP BY ALL
