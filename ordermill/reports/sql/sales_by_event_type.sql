WITH lines AS (
    SELECT *, if(json_type(specs, '$.event_type') = 'VARCHAR', specs ->> '$.event_type', '') AS named
    FROM shop_order_items JOIN shop_orders USING (order_id)
)
SELECT date_trunc('month', order_date) AS month,
    coalesce(nullif(lower(trim(named, ' ')), ''), 'unknown') AS event_type,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS qty_sold,
    sum(quantity::BIGINT * unit_price) AS sales_value
FROM lines
GROUP BY ALL
