SELECT order_item_id, order_id,
    to_json(struct_pack(color, custom_text, is_customizable, material, quantity))::TEXT AS work_specs
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
WHERE status IN ('PENDING', 'IN_PRODUCTION')
