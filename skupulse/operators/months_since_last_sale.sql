-- Months since each product's latest sale.
-- uses: sku_activity
SELECT sku, month, is_active,
       CAST(CAST(substr(month, 6, 2) AS INTEGER)
            - max(CASE WHEN is_active = 1 THEN CAST(substr(month, 6, 2) AS INTEGER) END)
              OVER (PARTITION BY sku ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS INTEGER) AS months_since_sale
FROM sku_activity ORDER BY sku, month
