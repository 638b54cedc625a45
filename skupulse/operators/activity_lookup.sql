-- Timelines of the default products.
-- uses: sku_activity
SELECT * FROM sku_activity WHERE sku IN ('10100', '10105K', '20021') ORDER BY sku, month
