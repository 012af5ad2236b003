SELECT event_time::DATE AS event_date, coalesce(category, 'unknown') AS product_category,
       coalesce(country, 'unknown') AS country, count(*) AS event_count,
       round(sum(exact_amount), 2)::DOUBLE AS amount_total
FROM distinct_events AS event
LEFT JOIN stg_products AS product ON product.product_id::VARCHAR = event.product_id
LEFT JOIN stg_customers USING (customer_id)
WHERE amount > 0 AND clean_status = 'confirmed'
GROUP BY ALL
