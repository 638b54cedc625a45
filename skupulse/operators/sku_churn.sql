-- Lifecycle status of each product-month.
-- uses: sku_activity
SELECT sku, month, orders, revenue, is_active,
       CAST(lag(is_active, 1, 0) OVER w AS INTEGER) AS was_active_last_month,
       CAST(lag(is_active, 2, 0) OVER w AS INTEGER) AS was_active_2mo_ago,
       CASE WHEN is_active = 1 AND lag(is_active, 1, 0) OVER w = 1 THEN 'retained'
            WHEN is_active = 1 AND lag(is_active, 1, 0) OVER w = 0
                 AND (lag(is_active, 2, 0) OVER w = 1 OR lag(is_active, 3, 0) OVER w = 1)
                 THEN 'reactivated'
            WHEN is_active = 1 THEN 'new'
            WHEN is_active = 0 AND lag(is_active, 1, 0) OVER w = 1 THEN 'churned'
            WHEN is_active = 0 AND lag(is_active, 1, 0) OVER w = 0 THEN 'dormant'
            ELSE 'other' END AS sku_status
FROM sku_activity
WINDOW w AS (PARTITION BY sku ORDER BY month)
