-- The appended month equals that month of the statuses of the whole grid.
-- uses: sku_churn
SELECT * FROM sku_churn WHERE month = '2010-12'
