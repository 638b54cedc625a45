-- Moves between statuses from month to month.
-- uses: sku_churn
WITH m AS (
    SELECT month, lag(sku_status) OVER (PARTITION BY sku ORDER BY month) AS from_status,
           sku_status AS to_status
    FROM sku_churn
)
SELECT month, from_status, to_status, CAST(count(*) AS BIGINT) AS skus
FROM m WHERE from_status IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
