-- Clean lines against distinct invoices per month.
-- uses: transactions
WITH m AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS lines,
           count(DISTINCT order_id) AS invoices, sum(line_revenue) AS revenue
    FROM transactions WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_month, CAST(lines AS BIGINT) AS lines, CAST(invoices AS BIGINT) AS invoices,
       CASE WHEN (invoices) <> 0 THEN CAST((2 * CAST(lines AS HUGEINT) * 100 + (invoices)) // (2 * (invoices)) AS DOUBLE) / 100 END AS lines_per_invoice,
       CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN (100 * invoices) <> 0 THEN CAST((2 * CAST(CAST((revenue) * 100 AS HUGEINT) AS HUGEINT) * 100 + (100 * invoices)) // (2 * (100 * invoices)) AS DOUBLE) / 100 END AS revenue_per_invoice
FROM m ORDER BY order_month
