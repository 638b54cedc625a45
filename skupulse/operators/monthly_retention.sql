-- Status counts and retention rate per month.
-- uses: sku_churn
WITH m AS (
    SELECT month,
           count(*) FILTER (WHERE sku_status = 'retained') AS retained,
           count(*) FILTER (WHERE sku_status = 'churned') AS churned,
           count(*) FILTER (WHERE sku_status = 'new') AS new_skus,
           count(*) FILTER (WHERE sku_status = 'reactivated') AS reactivated,
           count(*) FILTER (WHERE sku_status = 'dormant') AS dormant
    FROM sku_churn GROUP BY month
)
SELECT month, CAST(retained AS BIGINT) AS retained, CAST(churned AS BIGINT) AS churned,
       CAST(new_skus AS BIGINT) AS new_skus, CAST(reactivated AS BIGINT) AS reactivated,
       CAST(dormant AS BIGINT) AS dormant,
       CASE WHEN (retained + churned) <> 0 THEN CAST((2 * CAST(retained AS HUGEINT) * 1000 + (retained + churned)) // (2 * (retained + churned)) AS DOUBLE) / 10 END AS retention_rate_pct
FROM m ORDER BY month
