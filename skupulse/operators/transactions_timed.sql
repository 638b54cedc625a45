-- Clean lines with their arrival time, for arrival-time rules.
-- uses: raw_lines
SELECT invoice AS order_id, sku_norm AS sku, quantity, sale_date AS order_date,
       CAST(round(quantity * CAST(price AS DECIMAL(12,4)), 2) AS DECIMAL(18,2)) AS line_revenue,
       loaded_at
FROM raw_lines
WHERE reason IS NULL
