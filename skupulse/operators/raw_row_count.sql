-- All raw lines.
-- uses: invoice_lines
SELECT CAST(count(*) AS BIGINT) AS total_rows FROM invoice_lines
