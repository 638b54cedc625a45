-- Each dated return line at the usual price of the product's latest sale day up to then.
-- uses: raw_lines, transactions
WITH prices AS (
    SELECT sku, order_date, unit_price, count(*) AS n FROM transactions WHERE order_date IS NOT NULL GROUP BY ALL
), days AS (
    SELECT sku, order_date, unit_price FROM prices
    QUALIFY row_number() OVER (PARTITION BY sku, order_date ORDER BY n DESC, unit_price) = 1
), returned AS (
    SELECT invoice, sku_norm AS sku, CAST(customer_id AS VARCHAR) AS customer_id, sale_date AS return_date, -quantity AS units
    FROM raw_lines
    WHERE length(code_trim) >= 4 AND NOT is_admin AND customer_id IS NOT NULL AND price > 0
      AND quantity < 0 AND sale_date IS NOT NULL
)
SELECT r.invoice, r.sku, r.customer_id, r.return_date, CAST(r.units AS BIGINT) AS units_returned,
       d.order_date AS price_since, d.unit_price AS paid_price,
       CAST(round(r.units * d.unit_price, 2) AS DECIMAL(18,2)) AS return_value
FROM returned r ASOF LEFT JOIN days d ON r.sku = d.sku AND r.return_date >= d.order_date
