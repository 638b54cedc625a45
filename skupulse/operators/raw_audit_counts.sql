-- The four raw audit counts.
-- uses: invoice_lines
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS missing_customer_id,
       CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS return_rows,
       CAST(count(*) FILTER (WHERE price <= 0) AS BIGINT) AS bad_price_rows
FROM invoice_lines
