-- The risk summary of the stored trend flags.
-- uses: risk_summary
SELECT * FROM risk_summary
