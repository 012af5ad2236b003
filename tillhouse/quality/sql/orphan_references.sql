WITH referring AS (
    SELECT 'order_customer' AS relation, 'customer' AS kind, user_id::VARCHAR AS missing_key FROM stg_orders
    UNION ALL SELECT 'stream_customer', 'customer', customer_id FROM streaming_orders
    UNION ALL SELECT 'item_product', 'product', product_id::VARCHAR FROM exact_lines
    UNION ALL SELECT 'stream_product', 'product', product_id FROM streaming_orders
), known AS (
    SELECT 'customer' AS kind, customer_id AS missing_key FROM stg_customers
    UNION ALL SELECT 'product', product_id::VARCHAR FROM stg_products
)
SELECT relation, missing_key, count(*) AS row_count
FROM referring ANTI JOIN known USING (kind, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
