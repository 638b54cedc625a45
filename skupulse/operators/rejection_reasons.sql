-- Dropped lines per first failing rule.
-- uses: raw_lines
WITH r AS (SELECT reason, count(*) AS n FROM raw_lines WHERE reason IS NOT NULL GROUP BY reason),
t AS (SELECT count(*) AS total FROM raw_lines)
SELECT reason, CAST(n AS BIGINT) AS row_count, CASE WHEN (total) <> 0 THEN CAST((2 * CAST(n AS HUGEINT) * 1000 + (total)) // (2 * (total)) AS DOUBLE) / 10 END AS pct_of_raw
FROM r, t
ORDER BY list_position(['missing_customer', 'non_positive_quantity', 'non_positive_price',
                        'admin_code', 'short_code', 'missing_description', 'blank_description'],
                       reason)
