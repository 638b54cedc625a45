-- Buyers of ended products, and of all products at that time, who bought again within 90 days.
-- uses: transactions
WITH visits AS (
    SELECT DISTINCT customer_id, sku, order_date FROM transactions WHERE order_date IS NOT NULL
), ended AS (
    SELECT sku, max(order_date) AS last_sale_date FROM visits GROUP BY sku
    HAVING max(order_date) <= DATE '2010-12-09' - 90
), own AS (
    SELECT DISTINCT e.sku, e.last_sale_date, v.customer_id FROM ended e JOIN visits v ON v.sku = e.sku
    WHERE v.order_date BETWEEN e.last_sale_date - 89 AND e.last_sale_date
), everyone AS (
    SELECT DISTINCT e.last_sale_date, v.customer_id FROM ended e
    JOIN visits v ON v.order_date BETWEEN e.last_sale_date - 89 AND e.last_sale_date
), back AS (
    SELECT DISTINCT e.last_sale_date, v.customer_id FROM ended e
    JOIN visits v ON v.order_date BETWEEN e.last_sale_date + 1 AND e.last_sale_date + 90
), all_counts AS (
    SELECT e.last_sale_date, count(*) AS all_buyers, count(b.customer_id) AS all_back
    FROM everyone e LEFT JOIN back b ON b.last_sale_date = e.last_sale_date AND b.customer_id = e.customer_id GROUP BY 1
), own_counts AS (
    SELECT o.sku, o.last_sale_date, count(*) AS buyers, count(b.customer_id) AS buyers_back
    FROM own o LEFT JOIN back b ON b.last_sale_date = o.last_sale_date AND b.customer_id = o.customer_id GROUP BY 1, 2
)
SELECT sku, last_sale_date, buyers, buyers_back,
       CAST((2 * buyers_back * 1000 + buyers) // (2 * buyers) AS DOUBLE) / 10 AS back_pct,
       all_buyers, all_back,
       CAST((2 * all_back * 1000 + all_buyers) // (2 * all_buyers) AS DOUBLE) / 10 AS all_back_pct
FROM own_counts JOIN all_counts USING (last_sale_date)
