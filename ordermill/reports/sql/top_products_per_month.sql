WITH sales AS (
    SELECT date_trunc('month', order_date) AS month, name,
        sum(quantity)::BIGINT AS qty_sold, sum(quantity::BIGINT * unit_price) AS sales_value
    FROM shop_products JOIN shop_order_items USING (product_id) JOIN shop_orders USING (order_id)
    GROUP BY ALL
)
SELECT s.month, row_number() OVER (PARTITION BY s.month ORDER BY s.qty_sold DESC, s.name)::INT AS place,
    s.name, s.qty_sold, s.sales_value,
    s.qty_sold / sum(s.qty_sold) OVER (PARTITION BY s.month) AS unit_share,
    coalesce(earlier.qty_sold, 0) AS previous_qty
FROM sales s LEFT JOIN sales earlier ON earlier.name = s.name AND earlier.month = s.month - INTERVAL 1 MONTH
QUALIFY place <= 10
