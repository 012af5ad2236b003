WITH last_events AS (
    SELECT * FROM streaming_orders WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY event_time DESC, ingested_at DESC, status DESC, product_id DESC, amount DESC
    ) = 1
), sales AS (
    SELECT order_date AS sale_date, product_id::VARCHAR AS product_id, order_id AS batch_id, net
    FROM exact_lines
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND coalesce(status, '') NOT IN ('cancelled', 'returned')
    UNION ALL BY NAME
    SELECT event_time::DATE AS sale_date, product_id, order_id AS stream_id, amount::DECIMAL(24, 8) AS amount
    FROM last_events
    WHERE isfinite(amount) AND amount > 0
      AND lower(regexp_replace(status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) IS DISTINCT FROM 'cancelled'
)
SELECT sale_date, product_id, count(DISTINCT batch_id) AS batch_orders, coalesce(sum(net), 0)::DOUBLE AS batch_revenue,
       count(DISTINCT stream_id) AS stream_orders, coalesce(round(sum(amount), 2), 0)::DOUBLE AS stream_revenue
FROM sales GROUP BY ALL
