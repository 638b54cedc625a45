-- Raw lines without customer.
-- uses: invoice_lines
SELECT CAST(count(*) AS BIGINT) AS missing_customer_id FROM invoice_lines WHERE customer_id IS NULL
