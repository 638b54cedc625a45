-- Clean lines.
-- uses: transactions
SELECT CAST(count(*) AS BIGINT) AS clean_rows FROM transactions
