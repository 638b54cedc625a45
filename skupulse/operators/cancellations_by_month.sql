-- Cancelled invoices per sale month.
-- uses: raw_lines
SELECT strftime(sale_date, '%Y-%m') AS order_month,
       CAST(count(DISTINCT invoice) AS BIGINT) AS cancelled_invoices,
       CAST(count(*) AS BIGINT) AS cancelled_lines,
       CAST(-sum(quantity) AS BIGINT) AS units_cancelled,
       CAST(round(-sum(quantity * CAST(price AS DECIMAL(24,6))), 2) AS DECIMAL(18,2)) AS value_cancelled
FROM raw_lines
WHERE sale_date IS NOT NULL AND starts_with(trim(invoice, ' '), 'C')
GROUP BY 1 ORDER BY 1
