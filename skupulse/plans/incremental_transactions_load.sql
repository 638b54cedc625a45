-- The store after the last default cutoff (2011-03-31 12:00 UTC).
-- uses: transactions
-- It holds the clean lines of every row that arrived by the cutoff; the
-- guard returns no rows if any row arrived later, so a mismatch shows.
SELECT * FROM transactions
WHERE (SELECT max(loaded_at) FROM invoice_lines) <= TIMESTAMPTZ '2011-03-31 12:00:00+00'
