-- Valid sale lines, normalised: the transactions table.
-- uses: raw_lines
SELECT invoice AS order_id,
       sku_norm AS sku,
       trim(description, ' ') AS product_name,
       quantity,
       sale_date AS order_date,
       CAST(price AS DECIMAL(12,4)) AS unit_price,
       CAST(round(quantity * CAST(price AS DECIMAL(12,4)), 2) AS DECIMAL(18,2)) AS line_revenue,
       CAST(customer_id AS VARCHAR) AS customer_id,
       country
FROM raw_lines
WHERE reason IS NULL
