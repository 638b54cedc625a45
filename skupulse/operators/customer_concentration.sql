-- Top 50 customers by clean revenue.
-- uses: transactions
WITH c AS (
    SELECT customer_id, count(*) AS lines, sum(line_revenue) AS revenue
    FROM transactions GROUP BY customer_id
), t AS (SELECT CAST((sum(line_revenue)) * 100 AS HUGEINT) AS total FROM transactions),
top AS (
    SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id ASC) AS rank
    FROM c ORDER BY revenue DESC, customer_id ASC LIMIT 50
), run AS (
    SELECT *, sum(revenue) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM top
)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, CAST(lines AS BIGINT) AS lines,
       CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN (total) <> 0 THEN CAST((2 * CAST(CAST((revenue) * 100 AS HUGEINT) AS HUGEINT) * 10000 + (total)) // (2 * (total)) AS DOUBLE) / 100 END AS pct_of_revenue,
       CASE WHEN (total) <> 0 THEN CAST((2 * CAST(CAST((cum) * 100 AS HUGEINT) AS HUGEINT) * 10000 + (total)) // (2 * (total)) AS DOUBLE) / 100 END AS cumulative_pct
FROM run, t ORDER BY rank
