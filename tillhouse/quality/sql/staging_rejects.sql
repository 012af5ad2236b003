WITH judged AS (
    SELECT 'raw_orders' AS table_name, order_id::VARCHAR AS record_id,
           CASE WHEN order_id IS NULL THEN 'null_id' WHEN user_id IS NULL THEN 'null_user_id' END AS reason
    FROM raw_orders
    UNION ALL
    SELECT 'raw_products', product_id::VARCHAR,
           CASE WHEN product_id IS NULL THEN 'null_id'
                WHEN row_number() OVER (PARTITION BY product_id) > 1 THEN 'superseded' END
    FROM raw_products
    UNION ALL
    SELECT 'raw_customers', customer_id,
           CASE WHEN customer_id IS NULL THEN 'null_id' WHEN email IS NULL THEN 'null_email'
                WHEN row_number() OVER (PARTITION BY customer_id, email IS NULL) > 1 THEN 'superseded' END
    FROM raw_customers
)
SELECT * FROM judged WHERE reason IS NOT NULL
