SELECT date_trunc('month', paid_at) AS month, sum(amount) AS revenue FROM shop_payments GROUP BY ALL
