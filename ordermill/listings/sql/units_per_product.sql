SELECT product_id, sum(quantity)::BIGINT AS qty_sold FROM shop_order_items GROUP BY ALL
