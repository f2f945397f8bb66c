WITH requests AS (
    SELECT DISTINCT * FROM order_requests WHERE quantity > 0 AND product_name IN (SELECT name FROM shop_products)
)
SELECT date_trunc('day', requested_at) - to_days(days_back) AS window_start, product_name,
    count(*) AS request_count, sum(quantity)::BIGINT AS qty_requested
FROM (SELECT *, unnest(range(7))::INT AS days_back FROM requests)
GROUP BY ALL
