-- Count and share of each risk flag.
-- uses: at_risk_skus
WITH c AS (SELECT risk_flag, count(*) AS n FROM at_risk_skus GROUP BY risk_flag),
t AS (SELECT sum(n) AS total FROM c)
SELECT risk_flag, CAST(n AS BIGINT) AS sku_count, CASE WHEN (total) <> 0 THEN CAST((2 * CAST(n AS HUGEINT) * 1000 + (total)) // (2 * (total)) AS DOUBLE) / 10 END AS pct_of_catalog
FROM c, t ORDER BY n DESC, risk_flag ASC
