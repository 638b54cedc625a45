-- Lines, revenue and customers for every combination of tier, country and month, with subtotals.
-- uses: transactions, sku_catalog
WITH lines AS (
    SELECT c.price_tier, t.country, strftime(t.order_date, '%Y-%m') AS order_month, t.line_revenue, t.customer_id
    FROM transactions t JOIN sku_catalog c USING (sku)
)
SELECT price_tier, country, order_month,
       CAST(1 - grouping(price_tier) AS INTEGER) AS by_tier, CAST(1 - grouping(country) AS INTEGER) AS by_country,
       CAST(1 - grouping(order_month) AS INTEGER) AS by_month,
       count(*) AS lines, CAST(sum(line_revenue) AS DECIMAL(18,2)) AS revenue, count(DISTINCT customer_id) AS customers
FROM lines GROUP BY CUBE (price_tier, country, order_month)
