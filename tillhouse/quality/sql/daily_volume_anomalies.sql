WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM stg_orders
), counted AS (
    SELECT order_date, count(DISTINCT order_id) AS order_count FROM days LEFT JOIN stg_orders USING (order_date)
    GROUP BY ALL
), compared AS (
    SELECT *, CASE WHEN count(*) OVER recent = 28 THEN median(order_count) OVER recent END AS baseline
    FROM counted
    WINDOW recent AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN order_count > 2 * baseline THEN 'spike'
               WHEN 2 * order_count < baseline THEN 'drop' ELSE 'normal' END AS verdict
FROM compared
