WITH events AS (
    SELECT order_id, event_time, ingested_at,
           lower(regexp_replace(status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS status
    FROM streaming_orders
), placed AS (
    SELECT order_id, min(event_time) AS placed_at, min(ingested_at) AS stored_at
    FROM events WHERE status = 'pending' GROUP BY order_id
), answered AS (
    SELECT order_id, min(event_time) AS answered_at, min(status) AS answer
    FROM events WHERE status IN ('confirmed', 'cancelled') GROUP BY order_id
)
SELECT coalesce(placed_at, stored_at)::DATE AS order_date, count(*) AS pending_orders,
       count(*) FILTER (answer = 'confirmed') AS confirmed_orders,
       count(*) FILTER (answer = 'cancelled') AS cancelled_orders,
       count(*) FILTER (answer IS NULL) AS open_orders,
       avg(epoch_us(answered_at) - epoch_us(placed_at)) FILTER (answered_at >= placed_at) / 1e6 AS mean_wait_seconds,
       confirmed_orders / pending_orders AS confirmation_rate
FROM placed LEFT JOIN answered USING (order_id)
GROUP BY order_date
