WITH totals AS (SELECT order_id, sum(quantity::BIGINT * unit_price) AS order_total FROM shop_order_items GROUP BY ALL),
measures AS (
    SELECT customer_id, (DATE '2025-10-31' - max(order_date)::DATE)::INT AS recency_days,
        count(*) AS order_count, coalesce(sum(order_total), 0) AS spend
    FROM shop_orders LEFT JOIN totals USING (order_id)
    WHERE order_date <= TIMESTAMPTZ '2025-10-31 12:00:00+00'
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM measures
