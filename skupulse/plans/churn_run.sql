-- The monthly retention report of the stored statuses.
-- uses: monthly_retention
SELECT * FROM monthly_retention
