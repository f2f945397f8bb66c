WITH contents AS (
    SELECT order_id, list_sort(list(json_array(product_id, quantity, custom_text)::TEXT)) AS lines,
        sum(quantity::BIGINT * unit_price) AS order_total
    FROM shop_order_items
    GROUP BY order_id
)
SELECT order_id, customer_id, order_date, lag(order_id) OVER alike AS previous_id, order_total
FROM shop_orders JOIN contents USING (order_id)
WINDOW alike AS (PARTITION BY customer_id, lines ORDER BY order_date, order_id)
QUALIFY epoch_us(order_date) - epoch_us(lag(order_date) OVER alike) <= 600e6
