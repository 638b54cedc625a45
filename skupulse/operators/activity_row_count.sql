-- Rows of the activity grid.
-- uses: sku_activity
SELECT CAST(count(*) AS BIGINT) AS total_rows FROM sku_activity
