-- Products sold under more than one name.
-- uses: transactions, sku_catalog
WITH n AS (SELECT sku, product_name, count(*) AS lines FROM transactions GROUP BY 1, 2),
multi AS (SELECT sku FROM n GROUP BY sku HAVING count(*) >= 2)
SELECT n.sku, n.product_name, CAST(n.lines AS BIGINT) AS lines,
       CAST(CASE WHEN n.product_name = c.product_name THEN 1 ELSE 0 END AS INTEGER) AS is_chosen
FROM n JOIN multi USING (sku) JOIN sku_catalog c ON c.sku = n.sku
ORDER BY n.sku, n.lines DESC, n.product_name
