-- Raw lines with negative quantity.
-- uses: invoice_lines
SELECT CAST(count(*) AS BIGINT) AS return_rows FROM invoice_lines WHERE quantity < 0
