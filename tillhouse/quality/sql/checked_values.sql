-- Every value of every checked bronze and silver column, as text.
SELECT 'raw_orders' AS table_name, unnest(['order_id', 'user_id']) AS column_name,
       unnest([order_id, user_id])::VARCHAR AS value
FROM raw_orders
UNION ALL SELECT 'raw_products', 'product_id', product_id::VARCHAR FROM raw_products
UNION ALL SELECT 'raw_customers', unnest(['customer_id', 'email']), unnest([customer_id, email]) FROM raw_customers
UNION ALL SELECT 'stg_orders', unnest(['order_id', 'user_id', 'products', 'status']),
                 unnest([order_id::VARCHAR, user_id::VARCHAR, products, status]) FROM stg_orders
UNION ALL SELECT 'stg_products', unnest(['product_id', 'category', 'price']),
                 unnest([product_id::VARCHAR, category, price::VARCHAR]) FROM stg_products
UNION ALL SELECT 'stg_customers', unnest(['customer_id', 'email', 'gender']),
                 unnest([customer_id, email, gender]) FROM stg_customers
