-- Raw audit counts beside the size of the stored transactions.
-- uses: transactions
WITH a AS (
    SELECT count(*) AS raw_rows,
           count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_id,
           count(*) FILTER (WHERE quantity < 0) AS return_rows,
           count(*) FILTER (WHERE price <= 0) AS bad_price_rows
    FROM invoice_lines
),
t AS (SELECT count(*) AS clean_rows, count(DISTINCT sku) AS total_skus,
             count(DISTINCT customer_id) AS total_customers FROM transactions)
SELECT CAST(raw_rows AS BIGINT) AS raw_rows, CAST(missing_customer_id AS BIGINT) AS missing_customer_id,
       CAST(return_rows AS BIGINT) AS return_rows, CAST(bad_price_rows AS BIGINT) AS bad_price_rows,
       CAST(clean_rows AS BIGINT) AS clean_rows,
       CASE WHEN raw_rows <> 0 THEN CAST((2 * CAST(raw_rows - clean_rows AS HUGEINT) * 1000 + raw_rows) // (2 * raw_rows) AS DOUBLE) / 10 END AS pct_removed,
       CAST(total_skus AS BIGINT) AS total_skus, CAST(total_customers AS BIGINT) AS total_customers
FROM a, t
