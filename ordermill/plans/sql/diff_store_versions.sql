WITH requested AS (
    SELECT email, last(name ORDER BY seq) AS name, last(phone ORDER BY seq) AS phone
    FROM customer_requests
    WHERE name IS NOT NULL AND email IS NOT NULL
    GROUP BY email
), statuses AS (
    SELECT order_id, arg_max(new_status, seq) AS new_status FROM status_requests WHERE new_status IS NOT NULL GROUP BY 1
), deleted AS (
    SELECT order_id FROM shop_orders WHERE order_id IN (SELECT target FROM delete_requests WHERE kind = 'order')
), cells (table_name, row_key, column_name, old_value, new_value) AS (
    SELECT 'shop_customers', email, 'name', c.name, r.name FROM shop_customers c JOIN requested r USING (email)
    UNION ALL
    SELECT 'shop_customers', email, 'phone', c.phone, r.phone FROM shop_customers c JOIN requested r USING (email)
    UNION ALL
    SELECT 'shop_orders', order_id, 'status', status, new_status
    FROM shop_orders JOIN statuses USING (order_id) ANTI JOIN deleted USING (order_id)
), whole_rows (table_name, row_key, change) AS (
    SELECT 'shop_customers', email, 'insert' FROM requested ANTI JOIN shop_customers USING (email)
    UNION ALL
    SELECT 'shop_orders', order_id, 'delete' FROM deleted
    UNION ALL
    SELECT 'shop_order_items', order_item_id, 'delete' FROM shop_order_items JOIN deleted USING (order_id)
    UNION ALL
    SELECT 'shop_payments', payment_id, 'delete' FROM shop_payments JOIN deleted USING (order_id)
)
SELECT table_name, row_key, 'update' AS change, list(column_name ORDER BY column_name) AS changed_columns,
    list(old_value ORDER BY column_name) AS old_values, list(new_value ORDER BY column_name) AS new_values
FROM cells
WHERE old_value IS DISTINCT FROM new_value
GROUP BY table_name, row_key
UNION ALL
SELECT *, [], [], [] FROM whole_rows
