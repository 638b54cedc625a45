-- Churn and retention events per price tier.
-- uses: sku_churn, sku_catalog
WITH j AS (
    SELECT c.price_tier, ch.sku, ch.sku_status, c.active_lifespan_days
    FROM sku_churn ch JOIN sku_catalog c ON ch.sku = c.sku
), t AS (
    SELECT price_tier, count(DISTINCT sku) AS total_skus,
           count(*) FILTER (WHERE sku_status = 'churned') AS churn_events,
           count(*) FILTER (WHERE sku_status = 'retained') AS retained_events,
           sum(active_lifespan_days) AS ls, count(active_lifespan_days) AS lc
    FROM j GROUP BY price_tier
)
SELECT price_tier, CAST(total_skus AS BIGINT) AS total_skus,
       CAST(churn_events AS BIGINT) AS churn_events,
       CAST(retained_events AS BIGINT) AS retained_events,
       CASE WHEN (churn_events + retained_events) <> 0 THEN CAST((2 * CAST(churn_events AS HUGEINT) * 1000 + (churn_events + retained_events)) // (2 * (churn_events + retained_events)) AS DOUBLE) / 10 END AS churn_rate_pct,
       CASE WHEN lc <> 0 THEN CAST((2 * CAST(ls AS HUGEINT) + lc) // (2 * lc) AS DOUBLE) END AS avg_lifespan_days
FROM t ORDER BY price_tier
