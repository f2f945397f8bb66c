WITH lines AS (
    SELECT order_item_id, order_id, order_date, status, quantity,
        lower(trim(material, ' ')) AS material, coalesce(lower(trim(color, ' ')), '') AS color
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status IN ('PENDING', 'IN_PRODUCTION')
)
SELECT order_item_id, order_id, material, color, row_number() OVER queue AS place, quantity,
    (sum(quantity) OVER queue - quantity)::BIGINT AS units_ahead
FROM lines
WINDOW queue AS (PARTITION BY material, color ORDER BY status = 'PENDING', order_date, order_id, order_item_id)
