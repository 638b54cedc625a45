-- Runs of consecutive active months.
-- uses: sku_activity
WITH a AS (
    SELECT *, CAST(substr(month, 6, 2) AS INTEGER)
              - row_number() OVER (PARTITION BY sku ORDER BY month) AS grp
    FROM sku_activity WHERE is_active = 1
)
SELECT sku, min(month) AS start_month, max(month) AS end_month, CAST(count(*) AS INTEGER) AS months,
       CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM a GROUP BY sku, grp ORDER BY sku, start_month
