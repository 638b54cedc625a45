-- Active and inactive cells.
-- uses: sku_activity
WITH c AS (SELECT is_active, count(*) AS n FROM sku_activity GROUP BY is_active),
t AS (SELECT sum(n) AS total FROM c)
SELECT is_active, CAST(n AS BIGINT) AS row_count, CASE WHEN (total) <> 0 THEN CAST((2 * CAST(n AS HUGEINT) * 1000 + (total)) // (2 * (total)) AS DOUBLE) / 10 END AS pct FROM c, t
