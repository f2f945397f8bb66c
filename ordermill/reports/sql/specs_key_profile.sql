WITH members AS (
    SELECT product_id, unnest(json_keys(specs)) AS spec_key, unnest(json_type(specs, '$.*')) AS kind
    FROM shop_order_items
    WHERE json_type(specs) = 'OBJECT'
)
SELECT spec_key,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS value_type,
    count(*) AS line_count, count(DISTINCT product_id) AS product_count,
    count(*) / (SELECT count(*) FROM shop_order_items) AS line_share
FROM members
GROUP BY spec_key, value_type
