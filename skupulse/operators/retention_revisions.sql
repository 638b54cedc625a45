-- Monthly retention from the lines known at each month's close, beside the rate of all lines.
-- uses: transactions_timed
WITH closings AS (
    SELECT m AS closing, TIMESTAMPTZ '2010-01-02 00:00:00+00' + to_months(CAST(m AS INTEGER)) AS closes_at
    FROM generate_series(1, 12) t(m)
    UNION ALL SELECT 13, NULL
), sold AS (
    SELECT DISTINCT closing, sku, month(order_date) AS m
    FROM closings JOIN transactions_timed ON closes_at IS NULL OR loaded_at < closes_at
    WHERE year(order_date) = 2010
), months AS (
    SELECT DISTINCT closing, month FROM sold, generate_series(1, 12) t(month) WHERE month <= closing
), counts AS (
    SELECT months.closing, month, count(now.sku) AS retained, count(prior.sku) - count(now.sku) AS churned
    FROM months LEFT JOIN sold prior ON prior.closing = months.closing AND prior.m = month - 1
    LEFT JOIN sold now ON now.closing = months.closing AND now.m = month AND now.sku = prior.sku
    GROUP BY ALL
), rates AS (
    SELECT *, CASE WHEN retained + churned > 0 THEN
        CAST((2 * retained * 1000 + retained + churned) // (2 * (retained + churned)) AS DOUBLE) / 10 END AS rate
    FROM counts
)
SELECT printf('2010-%02d', r.closing) AS closing_month, printf('2010-%02d', r.month) AS month,
       r.retained, r.churned, r.rate AS retention_rate_pct, f.rate AS final_rate_pct
FROM rates r JOIN rates f ON f.month = r.month AND f.closing = 13
WHERE r.closing < 13
