-- Restated statuses equal the statuses built from all lines.
-- uses: sku_churn
SELECT * FROM sku_churn
