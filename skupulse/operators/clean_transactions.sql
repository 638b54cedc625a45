-- The transactions table.
-- uses: transactions
SELECT * FROM transactions
