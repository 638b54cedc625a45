-- Exact repeats and resent lines in the raw export.
-- uses: invoice_lines
WITH k AS (
    SELECT *, min(loaded_at) OVER (PARTITION BY invoice, stock_code, description, quantity,
                                   invoice_date, price, customer_id, country) AS first_load
    FROM invoice_lines
)
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS BIGINT) AS exact_repeat_rows,
       CAST(count(*) FILTER (WHERE loaded_at <> first_load) AS BIGINT) AS resent_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT invoice, stock_code, description, quantity,
                                   invoice_date, price, customer_id, country FROM invoice_lines)) AS BIGINT)
           AS distinct_lines_ignoring_load_time
FROM k
