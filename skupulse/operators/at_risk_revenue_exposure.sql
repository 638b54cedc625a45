-- Lifetime and fourth-quarter revenue per risk flag.
-- uses: at_risk_skus, sku_catalog, sku_activity
WITH q AS (
    SELECT sku, sum(revenue) AS q4 FROM sku_activity
    WHERE month IN ('2010-10', '2010-11', '2010-12') GROUP BY sku
), f AS (
    SELECT a.risk_flag, count(*) AS skus,
           coalesce(sum(c.total_revenue), 0) AS lifetime_revenue,
           coalesce(sum(q.q4), 0) AS q4_revenue
    FROM at_risk_skus a LEFT JOIN sku_catalog c ON a.sku = c.sku LEFT JOIN q ON q.sku = a.sku
    GROUP BY a.risk_flag
), t AS (SELECT CAST((sum(lifetime_revenue)) * 100 AS HUGEINT) AS total FROM f)
SELECT risk_flag, CAST(skus AS BIGINT) AS skus,
       CAST(lifetime_revenue AS DECIMAL(18,2)) AS lifetime_revenue,
       CAST(q4_revenue AS DECIMAL(18,2)) AS q4_revenue,
       CASE WHEN (total) <> 0 THEN CAST((2 * CAST(CAST((lifetime_revenue) * 100 AS HUGEINT) AS HUGEINT) * 1000 + (total)) // (2 * (total)) AS DOUBLE) / 10 END AS pct_of_lifetime_revenue
FROM f, t ORDER BY risk_flag
