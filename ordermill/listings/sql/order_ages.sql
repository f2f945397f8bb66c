SELECT order_id, TIMESTAMPTZ '2025-10-31 12:00:00+00' AS as_of,
    (as_of::DATE - order_date::DATE)::INT AS age_days, order_date > as_of AS is_post_dated
FROM shop_orders
