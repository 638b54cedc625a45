-- Product pairs on at least one in a thousand invoices.
-- uses: transactions
WITH held AS (SELECT DISTINCT order_id, sku FROM transactions WHERE order_id IS NOT NULL),
every AS (SELECT count(DISTINCT order_id) AS n FROM held),
per_sku AS (SELECT sku, count(*) AS n FROM held GROUP BY sku),
pairs AS (SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY 1, 2)
SELECT sku_a, sku_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       100 * baskets / every.n AS support_pct, baskets * every.n / (a.n * b.n) AS lift
FROM pairs JOIN per_sku a ON a.sku = sku_a JOIN per_sku b ON b.sku = sku_b, every
WHERE 1000 * baskets >= every.n
