-- The raw export unchanged.
-- uses: invoice_lines
SELECT * FROM invoice_lines
