-- Clean lines, products, customers and revenue per year.
-- uses: transactions
SELECT strftime(order_date, '%Y') AS year,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT sku) AS BIGINT) AS active_skus,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(line_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM transactions GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
