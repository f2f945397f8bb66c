WITH members AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
baskets AS (SELECT count(DISTINCT order_id) AS n, greatest(3, ceil(n / 2000)) AS needed FROM members),
twos AS (
    SELECT order_id, s.product_id || ',' || m.product_id AS bundle, m.product_id AS last_id, 2 AS bundle_size
    FROM members s JOIN members m USING (order_id)
    WHERE m.product_id > s.product_id
    QUALIFY count(*) OVER (PARTITION BY s.product_id, m.product_id) >= (SELECT needed FROM baskets)
),
threes AS (
    SELECT order_id, s.bundle || ',' || product_id AS bundle, product_id AS last_id, 3
    FROM twos s JOIN members USING (order_id)
    WHERE product_id > s.last_id
    QUALIFY count(*) OVER (PARTITION BY s.bundle, product_id) >= (SELECT needed FROM baskets)
),
fours AS (
    SELECT order_id, s.bundle || ',' || product_id, product_id, 4
    FROM threes s JOIN members USING (order_id)
    WHERE product_id > s.last_id
    QUALIFY count(*) OVER (PARTITION BY s.bundle, product_id) >= (SELECT needed FROM baskets)
)
SELECT bundle, bundle_size, count(*) AS order_count, count(*) / (SELECT n FROM baskets) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY bundle, bundle_size
