WITH daily AS (SELECT paid_at::DATE AS day, sum(amount) AS revenue FROM shop_payments GROUP BY ALL),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily),
series AS (SELECT day, coalesce(revenue, 0) AS revenue FROM calendar LEFT JOIN daily USING (day))
SELECT day, revenue,
    (SELECT sum(revenue) FROM series WHERE day BETWEEN s.day - 6 AND s.day) AS trailing_7,
    (SELECT sum(revenue) FROM series WHERE day BETWEEN s.day - 27 AND s.day) AS trailing_28,
    (SELECT sum(revenue) FROM series WHERE day BETWEEN date_trunc('month', s.day) AND s.day) AS month_to_date,
    (SELECT revenue FROM series WHERE day = s.day - 364) AS revenue_year_ago
FROM series s
