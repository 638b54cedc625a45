-- Active products and revenue per month and tier.
-- uses: sku_churn, sku_catalog
SELECT ch.month, c.price_tier,
       CAST(sum(ch.is_active) AS BIGINT) AS active_skus,
       CAST(coalesce(sum(ch.revenue) FILTER (WHERE ch.is_active = 1), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) FILTER (WHERE ch.sku_status = 'retained') AS BIGINT) AS retained,
       CAST(count(*) FILTER (WHERE ch.sku_status = 'churned') AS BIGINT) AS churned
FROM sku_churn ch JOIN sku_catalog c ON ch.sku = c.sku
GROUP BY 1, 2 ORDER BY 1, 2
