WITH totals AS (SELECT order_id, sum(quantity::BIGINT * unit_price) AS order_total FROM shop_order_items GROUP BY ALL),
received AS (
    SELECT order_id, sum(amount) AS paid
    FROM shop_payments
    WHERE paid_at <= TIMESTAMPTZ '2025-10-31 12:00:00+00'
    GROUP BY ALL
),
debts AS (
    SELECT customer_id, DATE '2025-10-31' - order_date::DATE AS age, order_total - coalesce(paid, 0) AS due
    FROM shop_orders JOIN totals USING (order_id) LEFT JOIN received USING (order_id)
    WHERE status <> 'CANCELLED' AND order_date <= TIMESTAMPTZ '2025-10-31 12:00:00+00' AND due > 0
)
SELECT customer_id, count(*) AS order_count,
    sum(if(age <= 30, due, 0)) AS due_0_30,
    sum(if(age BETWEEN 31 AND 60, due, 0)) AS due_31_60,
    sum(if(age BETWEEN 61 AND 90, due, 0)) AS due_61_90,
    sum(if(age > 90, due, 0)) AS due_over_90,
    sum(due) AS due_total, max(age)::INT AS oldest_days
FROM debts
GROUP BY ALL
