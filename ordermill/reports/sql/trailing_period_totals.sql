WITH periods AS (
    SELECT 'days' AS period_unit, unnest([7, 30, 90]) AS period_length
    UNION ALL
    SELECT 'months', unnest([1, 6, 8, 12])
),
starts AS (
    SELECT *,
        TIMESTAMPTZ '2025-10-31 12:00:00+00'
            - if(period_unit = 'days', to_days(period_length), to_months(period_length)) AS starts_at
    FROM periods
)
SELECT *,
    (SELECT coalesce(sum(amount), 0) FROM shop_payments WHERE paid_at >= starts_at) AS revenue,
    (SELECT count(*) FROM shop_orders WHERE order_date >= starts_at) AS order_count,
    (
        SELECT coalesce(sum(quantity), 0)::BIGINT
        FROM shop_orders JOIN shop_order_items USING (order_id)
        WHERE order_date >= starts_at
    ) AS qty_sold
FROM starts
