-- Raw lines with price at most 0.
-- uses: invoice_lines
SELECT CAST(count(*) AS BIGINT) AS bad_price_rows FROM invoice_lines WHERE price <= 0
