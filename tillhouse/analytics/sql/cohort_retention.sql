WITH dated AS (
    SELECT user_id, order_date, date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM stg_orders WHERE order_date IS NOT NULL
), sized AS (
    SELECT *, date_diff('month', cohort_month, order_date) AS month_offset,
           count(DISTINCT user_id) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dated
)
SELECT cohort_month, month_offset, cohort_size, count(DISTINCT user_id) AS active_customers,
       active_customers / cohort_size AS retention
FROM sized GROUP BY cohort_month, month_offset, cohort_size
