-- Buyers per lifecycle status and month of 2010, with the retention rate.
-- uses: transactions
WITH yr AS (
    SELECT * FROM transactions
    WHERE order_date >= DATE '2010-01-01' AND order_date < DATE '2011-01-01'
      AND customer_id IS NOT NULL
), buyers AS (SELECT DISTINCT customer_id FROM yr),
months AS (SELECT '2010-' || lpad(CAST(m AS VARCHAR), 2, '0') AS month FROM range(1, 13) t(m)),
cm AS (SELECT customer_id, strftime(order_date, '%Y-%m') AS month, count(*) AS orders
       FROM yr GROUP BY 1, 2),
grid AS (
    SELECT b.customer_id, m.month, CASE WHEN cm.orders > 0 THEN 1 ELSE 0 END AS is_active
    FROM buyers b CROSS JOIN months m
    LEFT JOIN cm ON b.customer_id = cm.customer_id AND m.month = cm.month
), labelled AS (
    SELECT month,
           CASE WHEN is_active = 1 AND lag(is_active, 1, 0) OVER w = 1 THEN 'retained'
                WHEN is_active = 1 AND (lag(is_active, 2, 0) OVER w = 1 OR lag(is_active, 3, 0) OVER w = 1)
                     THEN 'reactivated'
                WHEN is_active = 1 THEN 'new'
                WHEN lag(is_active, 1, 0) OVER w = 1 THEN 'churned'
                ELSE 'dormant' END AS status
    FROM grid WINDOW w AS (PARTITION BY customer_id ORDER BY month)
), c AS (
    SELECT month,
           count(*) FILTER (WHERE status = 'retained') AS retained,
           count(*) FILTER (WHERE status = 'churned') AS churned,
           count(*) FILTER (WHERE status = 'new') AS new_customers,
           count(*) FILTER (WHERE status = 'reactivated') AS reactivated,
           count(*) FILTER (WHERE status = 'dormant') AS dormant
    FROM labelled GROUP BY month
)
SELECT month, CAST(retained AS BIGINT) AS retained, CAST(churned AS BIGINT) AS churned,
       CAST(new_customers AS BIGINT) AS new_customers, CAST(reactivated AS BIGINT) AS reactivated,
       CAST(dormant AS BIGINT) AS dormant,
       CASE WHEN (retained + churned) <> 0 THEN CAST((2 * CAST(retained AS HUGEINT) * 1000 + (retained + churned)) // (2 * (retained + churned)) AS DOUBLE) / 10 END AS retention_rate_pct
FROM c ORDER BY month
