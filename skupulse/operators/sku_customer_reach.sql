-- Distinct buyers, countries and invoices per product.
-- uses: transactions
WITH b AS (SELECT sku, customer_id, count(*) AS n FROM transactions GROUP BY 1, 2),
bb AS (SELECT sku, count(*) AS customers, max(n) AS top_lines FROM b GROUP BY sku),
s AS (SELECT sku, count(*) AS lines, count(DISTINCT country) AS countries,
             count(DISTINCT order_id) AS invoices FROM transactions GROUP BY sku)
SELECT s.sku, CAST(lines AS BIGINT) AS lines, CAST(customers AS BIGINT) AS customers,
       CAST(countries AS BIGINT) AS countries, CAST(invoices AS BIGINT) AS invoices,
       CASE WHEN (lines) <> 0 THEN CAST((2 * CAST(top_lines AS HUGEINT) * 1000 + (lines)) // (2 * (lines)) AS DOUBLE) / 10 END AS top_customer_share_pct
FROM s JOIN bb ON s.sku = bb.sku ORDER BY s.sku
