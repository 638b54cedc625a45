-- Size and active share of the stored activity grid.
-- uses: sku_activity
WITH g AS (
    SELECT count(DISTINCT sku) AS skus, count(*) AS grid_rows,
           count(*) FILTER (WHERE is_active = 1) AS active_cells
    FROM sku_activity
),
d AS (SELECT count(*) AS duplicate_cells
      FROM (SELECT sku, month FROM sku_activity GROUP BY sku, month HAVING count(*) > 1))
SELECT CAST(skus AS BIGINT) AS skus, CAST(grid_rows AS BIGINT) AS grid_rows,
       CAST(active_cells AS BIGINT) AS active_cells,
       CASE WHEN grid_rows <> 0 THEN CAST((2 * CAST(active_cells AS HUGEINT) * 1000 + grid_rows) // (2 * grid_rows) AS DOUBLE) / 10 END AS pct_active,
       CAST(duplicate_cells AS BIGINT) AS duplicate_cells
FROM g, d
