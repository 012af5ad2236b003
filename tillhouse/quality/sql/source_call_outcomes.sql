WITH calls AS (
    SELECT 'orders' AS entity, 'carts' AS array_key, * FROM order_responses
    UNION ALL SELECT 'products', 'products', * FROM product_responses
    UNION ALL SELECT 'customers', 'results', * FROM customer_responses
), delivered AS (
    SELECT entity, response_id, count(*) AS records FROM source_records GROUP BY ALL
)
SELECT entity, run_date,
       CASE WHEN records > 0 THEN 'delivered'
            WHEN try(json_type(body, '$.' || array_key)) = 'ARRAY' THEN 'empty_page'
            WHEN try(json_type(body)) = 'OBJECT' THEN 'no_records_array' ELSE 'not_json_object' END AS outcome,
       count(*) AS call_count, coalesce(sum(records), 0)::BIGINT AS record_count,
       count(*) / sum(count(*)) OVER (PARTITION BY entity, run_date) AS call_share
FROM calls LEFT JOIN delivered USING (entity, response_id)
GROUP BY 1, 2, 3
