SELECT order_id, customer_id, product_id, amount, status, event_time, min(ingested_at) AS ingested_at,
       count(*) AS copies,
       coalesce(event_time, min(ingested_at))::DATE AS event_date
FROM streaming_orders
GROUP BY order_id, customer_id, product_id, amount, status, event_time
