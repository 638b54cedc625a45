-- Count and share of each status.
-- uses: sku_churn
WITH c AS (SELECT sku_status, count(*) AS n FROM sku_churn GROUP BY sku_status),
t AS (SELECT sum(n) AS total FROM c)
SELECT sku_status, CAST(n AS BIGINT) AS count, CASE WHEN (total) <> 0 THEN CAST((2 * CAST(n AS HUGEINT) * 1000 + (total)) // (2 * (total)) AS DOUBLE) / 10 END AS pct
FROM c, t ORDER BY n DESC, sku_status ASC
