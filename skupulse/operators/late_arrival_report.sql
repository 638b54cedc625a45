-- Late-arriving raw lines per sale month.
-- uses: raw_lines
WITH d AS (
    SELECT sale_date,
           DATE '1970-01-01' + CAST(epoch_us(loaded_at) // 86400000000 AS INTEGER) AS load_date
    FROM raw_lines WHERE sale_date IS NOT NULL
), m AS (
    SELECT strftime(sale_date, '%Y-%m') AS order_month,
           count(*) AS lines,
           count(*) FILTER (WHERE date_diff('day', sale_date, load_date) > 1) AS late_lines,
           max(date_diff('day', sale_date, load_date)) AS max_delay_days,
           count(*) FILTER (WHERE load_date >= date_trunc('month', sale_date) + INTERVAL 1 MONTH + INTERVAL 1 DAY)
               AS lines_after_month_end
    FROM d GROUP BY 1
)
SELECT order_month, CAST(lines AS BIGINT) AS lines, CAST(late_lines AS BIGINT) AS late_lines,
       CASE WHEN (lines) <> 0 THEN CAST((2 * CAST(late_lines AS HUGEINT) * 1000 + (lines)) // (2 * (lines)) AS DOUBLE) / 10 END AS pct_late,
       CAST(max_delay_days AS INTEGER) AS max_delay_days,
       CAST(lines_after_month_end AS BIGINT) AS lines_after_month_end
FROM m ORDER BY order_month
