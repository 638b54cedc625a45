-- Clean lines per order month (NULL dates in one partition).
-- uses: transactions
SELECT strftime(order_date, '%Y-%m') AS order_month, CAST(count(*) AS BIGINT) AS row_count
FROM transactions GROUP BY 1
