-- Product-month sales totals of 2010.
-- uses: transactions
SELECT sku, strftime(order_date, '%Y-%m') AS order_month,
       CAST(count(*) AS BIGINT) AS orders_that_month,
       CAST(sum(quantity) AS BIGINT) AS units_that_month,
       CAST(sum(line_revenue) AS DECIMAL(18,2)) AS revenue_that_month
FROM transactions
WHERE order_date >= DATE '2010-01-01' AND order_date < DATE '2011-01-01'
GROUP BY 1, 2
