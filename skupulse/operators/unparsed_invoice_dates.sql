-- Invoice date texts that do not normalise.
-- uses: raw_lines
SELECT invoice_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS clean_lines
FROM raw_lines WHERE sale_date IS NULL
GROUP BY invoice_date
ORDER BY lines DESC, invoice_date ASC NULLS FIRST
