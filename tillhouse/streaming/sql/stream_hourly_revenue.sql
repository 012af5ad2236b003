WITH events AS (
    SELECT DISTINCT order_id, customer_id, product_id, exact_amount, status, clean_status, event_time
    FROM parsed_messages WHERE reason IS NULL AND publish_time <= event_time + INTERVAL 1 HOUR
)
SELECT date_trunc('hour', event_time) AS hour_start, coalesce(clean_status, 'unknown') AS status,
       count(*) AS event_count, round(sum(exact_amount), 2)::DOUBLE AS amount_total
FROM events GROUP BY ALL
