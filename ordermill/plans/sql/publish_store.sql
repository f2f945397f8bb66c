WITH cells AS (
    SELECT 'shop_customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM shop_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'shop_products', *
    FROM (SELECT COLUMNS(*)::TEXT FROM shop_products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'shop_orders', *
    FROM (SELECT COLUMNS(*)::TEXT FROM shop_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'shop_order_items', *
    FROM (SELECT COLUMNS(*)::TEXT FROM shop_order_items) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'shop_payments', *
    FROM (SELECT COLUMNS(*)::TEXT FROM shop_payments) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
