SELECT order_item_id, order_id, product_id,
    concat_ws(
        ',',
        CASE WHEN regexp_matches(custom_text, '[^ ]') THEN 'custom_text' END,
        CASE WHEN regexp_matches(font, '[^ ]') THEN 'font' END,
        CASE WHEN regexp_matches(color, '[^ ]') THEN 'color' END
    ) AS set_fields,
    status IN ('PENDING', 'IN_PRODUCTION') AS is_open
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
WHERE NOT is_customizable AND set_fields <> ''
