-- Products, lines and revenue per price tier.
-- uses: sku_catalog
WITH t AS (
    SELECT price_tier, count(*) AS skus, sum(total_orders) AS total_orders,
           sum(total_revenue) AS total_revenue
    FROM sku_catalog GROUP BY price_tier
), g AS (SELECT CAST((sum(total_revenue)) * 100 AS HUGEINT) AS total FROM t)
SELECT price_tier, CAST(skus AS BIGINT) AS skus, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_revenue AS DECIMAL(18,2)) AS total_revenue,
       CASE WHEN (total) <> 0 THEN CAST((2 * CAST(CAST((total_revenue) * 100 AS HUGEINT) AS HUGEINT) * 1000 + (total)) // (2 * (total)) AS DOUBLE) / 10 END AS pct_of_revenue
FROM t, g ORDER BY price_tier
