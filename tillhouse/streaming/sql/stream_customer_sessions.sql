WITH paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time)
                           + INTERVAL 30 MINUTE AS pause
    FROM distinct_events WHERE event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY customer_id ORDER BY event_time) AS session FROM paused
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
       count(DISTINCT order_id) AS order_count
FROM numbered GROUP BY customer_id, session
