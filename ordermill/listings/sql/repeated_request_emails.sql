SELECT 'shop_customers' AS table_name, 'unique' AS rule, 'email' AS column_name, seq AS row_key
FROM (SELECT DISTINCT * FROM customer_requests)
QUALIFY count(email) OVER (PARTITION BY email) > 1
