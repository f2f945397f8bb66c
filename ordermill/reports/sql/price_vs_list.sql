WITH sold AS (
    SELECT product_id, year(order_date)::INT AS order_year, quantity, unit_price, base_price,
        count(*) OVER (PARTITION BY product_id, year(order_date), unit_price) AS lines_at_price
    FROM shop_products JOIN shop_order_items USING (product_id) JOIN shop_orders USING (order_id)
)
SELECT product_id, order_year, sum(quantity)::BIGINT AS qty_sold,
    min(unit_price) AS min_price, max(unit_price) AS max_price,
    first(unit_price ORDER BY lines_at_price DESC, unit_price) AS usual_price,
    sum(quantity::BIGINT * unit_price) AS sales_value, sum(quantity::BIGINT * base_price) AS list_value,
    sales_value / nullif(list_value, 0) AS price_ratio
FROM sold
GROUP BY product_id, order_year
