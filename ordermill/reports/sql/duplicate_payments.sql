WITH marked AS (
    SELECT *, lower(trim(method, ' ')) AS kind,
        coalesce(epoch_us(paid_at) - epoch_us(lag(paid_at) OVER alike) <= 600e6, false) AS is_repeat
    FROM shop_payments
    WINDOW alike AS (PARTITION BY order_id, amount, lower(trim(method, ' ')) ORDER BY paid_at, payment_id)
),
runs AS (
    SELECT *, count_if(NOT is_repeat) OVER (PARTITION BY order_id, amount, kind ORDER BY paid_at, payment_id) AS run
    FROM marked
)
SELECT payment_id, order_id, amount, paid_at,
    first(payment_id) OVER (PARTITION BY order_id, amount, kind, run ORDER BY paid_at, payment_id) AS original_id
FROM runs
QUALIFY is_repeat
