-- First 30 product-month sales totals of 2010.
-- uses: monthly_sku_sales_full
SELECT * FROM monthly_sku_sales_full ORDER BY sku, order_month LIMIT 30
