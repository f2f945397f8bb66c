WITH totals AS (SELECT order_id, sum(quantity::BIGINT * unit_price) AS order_total FROM shop_order_items GROUP BY ALL),
firsts AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM shop_orders GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT cohort, date_diff('month', cohort, date_trunc('month', order_date))::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(order_total), 0) AS sales_value
FROM shop_orders JOIN firsts USING (customer_id) JOIN sizes USING (cohort) LEFT JOIN totals USING (order_id)
GROUP BY cohort, months_since, cohort_size
