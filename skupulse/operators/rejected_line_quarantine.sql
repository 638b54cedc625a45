-- Every dropped raw line with its first failing rule.
-- uses: raw_lines
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       loaded_at, reason
FROM raw_lines WHERE reason IS NOT NULL
