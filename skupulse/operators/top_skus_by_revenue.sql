-- The 20 products with most revenue.
-- uses: sku_catalog
SELECT * FROM sku_catalog ORDER BY total_revenue DESC, sku ASC LIMIT 20
