-- Lines and revenue of every product sold in 2010, for each month of that year.
-- uses: transactions
WITH sold AS (
    SELECT sku, month(order_date) AS sale_month, line_revenue
    FROM transactions
    WHERE year(order_date) = 2010
)
SELECT sku, printf('2010-%02d', m) AS month,
       count(*) FILTER (WHERE sale_month = m) AS orders,
       CAST(coalesce(sum(line_revenue) FILTER (WHERE sale_month = m), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(bool_or(sale_month = m) AS INTEGER) AS is_active
FROM sold, generate_series(1, 12) months(m)
GROUP BY sku, m
