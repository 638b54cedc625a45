-- Raw lines, clean lines and percent removed.
-- uses: raw_lines
WITH c AS (SELECT count(*) AS raw_rows, count(*) FILTER (WHERE reason IS NULL) AS clean_rows FROM raw_lines)
SELECT CAST(raw_rows AS BIGINT) AS raw_rows, CAST(clean_rows AS BIGINT) AS clean_rows,
       CASE WHEN (raw_rows) <> 0 THEN CAST((2 * CAST(raw_rows - clean_rows AS HUGEINT) * 1000 + (raw_rows)) // (2 * (raw_rows)) AS DOUBLE) / 10 END AS pct_removed
FROM c
