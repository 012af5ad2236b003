WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           product_id, order_id
    FROM distinct_events WHERE event_time IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT order_id) DESC, product_id) AS trend_rank,
       product_id, count(DISTINCT order_id) AS order_count
FROM windowed GROUP BY window_start, product_id
QUALIFY trend_rank <= 5
