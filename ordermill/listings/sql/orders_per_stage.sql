SELECT
    CASE WHEN status IN ('PENDING', 'IN_PRODUCTION') THEN 'open' WHEN status IN ('SHIPPED', 'CANCELLED') THEN 'closed'
        ELSE 'unclear' END AS stage,
    count(*) AS order_count
FROM shop_orders
GROUP BY ALL
