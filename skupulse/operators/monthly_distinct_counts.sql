-- Distinct products, customers and invoices per month.
-- uses: transactions
SELECT strftime(order_date, '%Y-%m') AS order_month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT sku) AS BIGINT) AS skus,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT order_id) AS BIGINT) AS invoices
FROM transactions WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
