-- Clean lines, customers and revenue per country.
-- uses: transactions
WITH c AS (
    SELECT country, count(*) AS lines, count(DISTINCT customer_id) AS customers,
           sum(line_revenue) AS revenue
    FROM transactions GROUP BY country
), t AS (SELECT sum(lines) AS total FROM c)
SELECT country, CAST(lines AS BIGINT) AS lines, CAST(customers AS BIGINT) AS customers,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CASE WHEN (total) <> 0 THEN CAST((2 * CAST(lines AS HUGEINT) * 1000 + (total)) // (2 * (total)) AS DOUBLE) / 10 END AS pct_of_lines
FROM c, t ORDER BY lines DESC, country ASC NULLS FIRST
