SELECT phone, customer_id, name
FROM shop_customers
ORDER BY phone NULLS LAST, customer_id
