-- A merged catalog equals the catalog built from all lines.
-- uses: sku_catalog
SELECT * FROM sku_catalog
