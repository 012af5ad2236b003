WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT user_id, order_date FROM stg_orders WHERE order_date IS NOT NULL)
)
SELECT user_id, count(*) AS order_days, median(gap) AS median_gap_days, max(gap) AS longest_gap_days,
       DATE '2026-04-05' - max(order_date) AS days_since_last, days_since_last > 2 * median_gap_days AS overdue
FROM gaps GROUP BY user_id HAVING order_days > 1
