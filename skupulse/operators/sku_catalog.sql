-- One row per product ever sold cleanly.
-- uses: transactions, price_bands
WITH names AS (
    SELECT sku, product_name, count(*) AS lines FROM transactions GROUP BY sku, product_name
), pick AS (
    SELECT sku, product_name FROM (
        SELECT sku, product_name,
               row_number() OVER (PARTITION BY sku ORDER BY lines DESC, product_name ASC) AS rn
        FROM names) WHERE rn = 1
), s AS (
    SELECT sku, count(*) AS n, CAST(sum(unit_price) * 10000 AS HUGEINT) AS p,
           min(order_date) AS first_seen_date, max(order_date) AS last_seen_date,
           sum(quantity) AS units, sum(line_revenue) AS revenue
    FROM transactions GROUP BY sku
)
SELECT s.sku,
       pick.product_name,
       CAST(CAST((2 * s.p + 100 * s.n) // (200 * s.n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_unit_price,
       b.price_tier,
       s.first_seen_date,
       s.last_seen_date,
       CAST(date_diff('day', s.first_seen_date, s.last_seen_date) AS BIGINT) AS active_lifespan_days,
       CAST(s.n AS BIGINT) AS total_orders,
       CAST(s.units AS BIGINT) AS total_units_sold,
       CAST(s.revenue AS DECIMAL(18,2)) AS total_revenue
FROM s
JOIN pick ON pick.sku = s.sku
LEFT JOIN price_bands b
  ON (b.lower_price IS NULL OR s.p >= b.lower_price * 10000 * s.n)
 AND (b.upper_price IS NULL OR s.p < b.upper_price * 10000 * s.n)
