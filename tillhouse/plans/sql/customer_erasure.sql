WITH profiles AS (
    SELECT customer_id, max(registered_at) AS registered, count(*) AS versions
    FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY ALL
), ordered AS (SELECT user_id::VARCHAR AS customer_id, max(date) AS placed FROM raw_orders GROUP BY ALL),
streamed AS (SELECT customer_id, max(ingested_at) AS ingested FROM streaming_orders GROUP BY ALL),
facts AS (
    SELECT customer_id_str AS customer_id, count(*) AS all_rows,
           count(coalesce(customer_name, customer_city, customer_country)) AS personal_rows
    FROM fct_orders GROUP BY 1
)
SELECT customer_id, greatest(registered, placed, ingested) AS last_active,
       (last_active < TIMESTAMPTZ '2025-04-01 00:00:00+00') IS TRUE AS erased,
       if(erased, 0, versions) AS profile_rows, (NOT erased AND email IS NOT NULL)::BIGINT AS dimension_rows,
       coalesce(all_rows, 0) AS fact_rows, if(erased, 0, coalesce(personal_rows, 0)) AS personal_fact_rows
FROM profiles LEFT JOIN ordered USING (customer_id) LEFT JOIN streamed USING (customer_id)
LEFT JOIN facts USING (customer_id) LEFT JOIN stg_customers USING (customer_id)
