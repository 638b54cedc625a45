-- Units sold against units returned per product.
-- uses: raw_lines
WITH p AS (
    SELECT sku_norm AS sku, quantity,
           quantity > 0 AND description IS NOT NULL AND trim(description, ' ') <> '' AS is_sale,
           quantity < 0 AS is_return
    FROM raw_lines
    WHERE code_trim IS NOT NULL AND length(code_trim) >= 4 AND NOT is_admin
      AND customer_id IS NOT NULL AND price > 0
), s AS (
    SELECT sku,
           coalesce(sum(quantity) FILTER (WHERE is_sale), 0) AS units_sold,
           coalesce(-sum(quantity) FILTER (WHERE is_return), 0) AS units_returned,
           count(*) FILTER (WHERE is_return) AS return_lines
    FROM p WHERE is_sale OR is_return GROUP BY sku
)
SELECT sku, CAST(units_sold AS BIGINT) AS units_sold, CAST(units_returned AS BIGINT) AS units_returned,
       CAST(return_lines AS BIGINT) AS return_lines,
       CAST(units_sold - units_returned AS BIGINT) AS net_units,
       CASE WHEN (units_sold) <> 0 THEN CAST((2 * CAST(units_returned AS HUGEINT) * 1000 + (units_sold)) // (2 * (units_sold)) AS DOUBLE) / 10 END AS return_rate_pct
FROM s ORDER BY sku
