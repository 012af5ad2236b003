WITH checked AS (
    SELECT 'stg_products' AS table_name, 'price' AS column_name, product_id::VARCHAR AS row_key, price AS failed_value
    FROM stg_products
    UNION ALL SELECT 'dim_customers', 'total_orders', customer_id, total_orders FROM dim_customers
    UNION ALL SELECT 'dim_products', 'list_price', product_id::VARCHAR, list_price FROM dim_products
    UNION ALL SELECT 'fct_orders', 'net_order_total', order_id::VARCHAR, net_order_total FROM order_facts
    UNION ALL SELECT 'mart_revenue_by_category', unnest(['net_revenue', 'pct_of_monthly_revenue']),
                     concat(month_start, '|', product_category), unnest([net_revenue, pct_of_monthly_revenue])
              FROM mart_revenue_by_category
)
SELECT table_name, column_name, severity, row_key, failed_value
FROM checked JOIN declared_checks USING (table_name, column_name)
WHERE check_kind = 'expression' AND failed_value NOT BETWEEN 0 AND upper_limit
