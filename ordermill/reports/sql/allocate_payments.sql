WITH received AS (SELECT order_id, (sum(amount) * 100)::HUGEINT AS paid FROM shop_payments GROUP BY ALL),
lines AS (
    SELECT *, (quantity::BIGINT * unit_price)::DECIMAL(38, 2) AS line_total, (line_total * 100)::HUGEINT AS cents
    FROM shop_order_items JOIN received USING (order_id)
),
shares AS (
    SELECT *, sum(cents) OVER (PARTITION BY order_id) AS total,
        paid * cents // total AS whole, paid * cents - whole * total AS remainder
    FROM lines
    QUALIFY total > 0
),
ranked AS (
    SELECT *, paid - sum(whole) OVER (PARTITION BY order_id) AS left_over,
        row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, order_item_id) AS place
    FROM shares
)
SELECT order_item_id, order_id, product_id, line_total,
    ((whole + (place <= left_over)::INT)::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS allocated
FROM ranked
