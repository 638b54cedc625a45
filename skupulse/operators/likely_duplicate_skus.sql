-- Products whose names share three quarters of their words.
-- uses: sku_catalog
WITH named AS (
    SELECT *, list_distinct(list_filter(regexp_split_to_array(upper(product_name), '\s+'), lambda w: w <> '')) AS words
    FROM sku_catalog),
pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, a.product_name AS name_a, b.product_name AS name_b,
           len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS total,
           CAST(b.first_seen_date - a.last_seen_date AS INTEGER) AS gap_days
    FROM named a JOIN named b
      ON (coalesce(a.first_seen_date, DATE '9999-01-01'), a.sku) < (coalesce(b.first_seen_date, DATE '9999-01-01'), b.sku))
SELECT sku_a, sku_b, name_a, name_b, shared / (total - shared) AS similarity, gap_days
FROM pairs WHERE shared > 0 AND 4 * shared >= 3 * (total - shared)
