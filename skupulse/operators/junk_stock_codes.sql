-- Most frequent junk code and description pairs.
-- uses: raw_lines
SELECT stock_code, description, CAST(count(*) AS BIGINT) AS row_count
FROM raw_lines
WHERE code_trim IS NOT NULL AND (length(code_trim) < 4 OR is_admin)
GROUP BY stock_code, description
ORDER BY row_count DESC, stock_code ASC NULLS FIRST, description ASC NULLS FIRST
LIMIT 30
