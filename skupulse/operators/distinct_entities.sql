-- Distinct products and customers among clean lines.
-- uses: transactions
SELECT CAST(count(DISTINCT sku) AS BIGINT) AS total_skus,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers
FROM transactions
