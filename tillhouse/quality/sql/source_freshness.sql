WITH deliveries AS (
    SELECT entity, unnest([if(outcome = 'delivered', run_date::TIMESTAMPTZ, NULL) FOR n IN range(call_count)]) AS time
    FROM source_call_outcomes
), clocks AS (
    SELECT 'raw_orders' AS table_name, 'date' AS column_name, list(date) AS times FROM raw_orders
    UNION ALL SELECT 'raw_customers', 'registered_at', list(registered_at) FROM raw_customers
    UNION ALL SELECT 'streaming_orders', 'ingested_at', list(ingested_at) FROM streaming_orders
    UNION ALL SELECT 'order_messages', 'publish_time', list(publish_time) FROM order_messages
    UNION ALL SELECT 'order_responses', 'run_date', list(time) FROM deliveries WHERE entity = 'orders'
    UNION ALL SELECT 'product_responses', 'run_date', list(time) FROM deliveries WHERE entity = 'products'
    UNION ALL SELECT 'customer_responses', 'run_date', list(time) FROM deliveries WHERE entity = 'customers'
), timed AS (
    SELECT * REPLACE (coalesce(times, []) AS times), TIMESTAMPTZ '2026-04-06 00:00:00+00' AS deadline FROM clocks
)
SELECT table_name, column_name,
       len([t FOR t IN times IF t IS NULL]) AS untimed_rows,
       len([t FOR t IN times IF t >= deadline]) AS future_rows,
       list_max([t FOR t IN times IF t < deadline]) AS newest,
       (epoch_us(deadline) - epoch_us(newest)) // 3600000000 AS age_hours,
       CASE WHEN newest >= deadline - INTERVAL 1 DAY THEN 'pass'
            WHEN newest >= deadline - INTERVAL 7 DAY THEN 'warn' ELSE 'error' END AS outcome
FROM timed
