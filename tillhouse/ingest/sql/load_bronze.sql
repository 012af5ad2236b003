WITH loads AS (
    SELECT run_date, unnest(['raw_orders', 'raw_products', 'raw_customers']) AS table_name
    FROM (SELECT run_date FROM order_responses UNION SELECT run_date FROM product_responses
          UNION SELECT run_date FROM customer_responses)
), ids AS (
    SELECT run_date, 'raw_orders' AS table_name, order_id::VARCHAR AS id FROM order_records
    UNION ALL SELECT run_date, 'raw_products', product_id::VARCHAR FROM product_records
    UNION ALL SELECT run_date, 'raw_customers', customer_id FROM customer_records
)
SELECT loads.*, count(ids.run_date) AS loaded_rows, count(DISTINCT id) AS distinct_ids
FROM loads LEFT JOIN ids USING (run_date, table_name)
GROUP BY ALL
