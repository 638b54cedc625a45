-- Monthly sales and status of products whose codes follow each other under one name.
-- uses: sku_activity, sku_catalog, likely_duplicate_skus
SELECT * FROM (
WITH RECURSIVE both_ways AS (
    SELECT sku_a AS x, sku_b AS y FROM likely_duplicate_skus WHERE gap_days > 0
    UNION SELECT sku_b, sku_a FROM likely_duplicate_skus WHERE gap_days > 0
), reached AS (
    SELECT sku, sku AS other FROM sku_catalog
    UNION SELECT r.sku, b.y FROM reached r JOIN both_ways b ON r.other = b.x
), member AS (
    SELECT sku, min(other) AS product FROM reached GROUP BY sku
), months AS (
    SELECT product, month, sum(orders) AS orders, sum(revenue) AS revenue, max(is_active) AS is_active
    FROM sku_activity JOIN member USING (sku) GROUP BY product, month
), earlier AS (
    SELECT *, coalesce(lag(is_active) OVER w, 0) AS one, coalesce(lag(is_active, 2) OVER w, 0) AS two,
           coalesce(lag(is_active, 3) OVER w, 0) AS three
    FROM months WINDOW w AS (PARTITION BY product ORDER BY month)
)
SELECT product, month, (SELECT count(*) FROM member m WHERE m.product = e.product) AS codes,
       CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(is_active AS INTEGER) AS is_active,
       CASE WHEN is_active = 1 AND one = 1 THEN 'retained'
            WHEN is_active = 1 AND two + three > 0 THEN 'reactivated'
            WHEN is_active = 1 THEN 'new'
            WHEN one = 1 THEN 'churned' ELSE 'dormant' END AS product_status
FROM earlier e
)
