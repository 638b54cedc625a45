-- Active share of each first-month cohort.
-- uses: sku_activity
WITH c AS (
    SELECT sku, month, is_active,
           min(CASE WHEN is_active = 1 THEN month END) OVER (PARTITION BY sku) AS cohort
    FROM sku_activity
), g AS (
    SELECT cohort, month, count(*) AS cohort_skus, sum(is_active) AS active_skus
    FROM c WHERE cohort IS NOT NULL AND month >= cohort GROUP BY 1, 2
)
SELECT cohort, month,
       CAST((CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER))
          - (CAST(substr(cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(cohort, 6, 2) AS INTEGER)) AS INTEGER)
          AS months_since,
       CAST(cohort_skus AS BIGINT) AS cohort_skus, CAST(active_skus AS BIGINT) AS active_skus,
       CASE WHEN (cohort_skus) <> 0 THEN CAST((2 * CAST(active_skus AS HUGEINT) * 1000 + (cohort_skus)) // (2 * (cohort_skus)) AS DOUBLE) / 10 END AS pct_active
FROM g ORDER BY cohort, month
