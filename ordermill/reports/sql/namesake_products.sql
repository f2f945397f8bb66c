SELECT name, count(*) AS product_count, min(product_id) AS chosen_id,
    first(base_price ORDER BY product_id) AS chosen_price, min(base_price) AS min_price, max(base_price) AS max_price
FROM shop_products
GROUP BY name
HAVING count(*) > 1
