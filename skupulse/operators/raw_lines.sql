-- Raw lines with normalised code and sale date, admin flag and first failing cleaning rule.
-- uses: invoice_lines, admin_codes
WITH d AS (
    SELECT *,
           split_part(trim(invoice_date, ' '), ' ', 1) AS date_text,
           upper(trim(stock_code, ' ')) AS sku_norm,
           trim(stock_code, ' ') AS code_trim
    FROM invoice_lines
), f AS (
    SELECT d.*,
           CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                THEN CAST(try_strptime('20' || split_part(date_text, '/', 3) || '-'
                                       || split_part(date_text, '/', 1) || '-'
                                       || split_part(date_text, '/', 2), '%Y-%m-%d') AS DATE)
           END AS sale_date,
           coalesce(sku_norm IN (SELECT code FROM admin_codes), false) AS is_admin
    FROM d
)
SELECT f.*,
       CASE WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'non_positive_quantity'
            WHEN price IS NULL OR price <= 0 THEN 'non_positive_price'
            WHEN is_admin THEN 'admin_code'
            WHEN code_trim IS NULL OR length(code_trim) < 4 THEN 'short_code'
            WHEN description IS NULL THEN 'missing_description'
            WHEN trim(description, ' ') = '' THEN 'blank_description'
       END AS reason
FROM f
