-- Mean price and tier per half of 2010 for products sold in both halves.
-- uses: transactions, price_bands
WITH s AS (
    SELECT sku,
           count(*) FILTER (WHERE order_date < DATE '2010-07-01') AS n1,
           CAST(sum(unit_price) FILTER (WHERE order_date < DATE '2010-07-01') * 10000 AS HUGEINT) AS p1,
           count(*) FILTER (WHERE order_date >= DATE '2010-07-01') AS n2,
           CAST(sum(unit_price) FILTER (WHERE order_date >= DATE '2010-07-01') * 10000 AS HUGEINT) AS p2
    FROM transactions
    WHERE order_date >= DATE '2010-01-01' AND order_date < DATE '2011-01-01'
    GROUP BY sku
), t AS (
    SELECT s.sku, s.n1, s.p1, s.n2, s.p2, b1.price_tier AS t1, b2.price_tier AS t2
    FROM s
    LEFT JOIN price_bands b1
      ON (b1.lower_price IS NULL OR s.p1 >= b1.lower_price * 10000 * s.n1)
     AND (b1.upper_price IS NULL OR s.p1 < b1.upper_price * 10000 * s.n1)
    LEFT JOIN price_bands b2
      ON (b2.lower_price IS NULL OR s.p2 >= b2.lower_price * 10000 * s.n2)
     AND (b2.upper_price IS NULL OR s.p2 < b2.upper_price * 10000 * s.n2)
    WHERE s.n1 > 0 AND s.n2 > 0
)
SELECT sku,
       CAST(n1 AS BIGINT) AS h1_lines,
       CAST(CAST((2 * p1 + 100 * n1) // (200 * n1) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS h1_avg_unit_price,
       t1 AS h1_price_tier,
       CAST(n2 AS BIGINT) AS h2_lines,
       CAST(CAST((2 * p2 + 100 * n2) // (200 * n2) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS h2_avg_unit_price,
       t2 AS h2_price_tier,
       CASE WHEN t2 > t1 THEN 'up' WHEN t2 < t1 THEN 'down' ELSE 'same' END AS tier_change
FROM t ORDER BY sku
