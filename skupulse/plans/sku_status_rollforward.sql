-- Rolled-forward statuses equal the statuses of the whole grid.
-- uses: sku_churn
SELECT * FROM sku_churn
