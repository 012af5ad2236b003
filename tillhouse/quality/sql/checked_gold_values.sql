-- Every value of every checked gold column, as text.
SELECT 'dim_customers' AS table_name, unnest(['customer_id', 'email', 'total_orders']) AS column_name,
       unnest([customer_id, email, total_orders::VARCHAR]) AS value
FROM dim_customers
UNION ALL SELECT 'dim_products', unnest(['product_id', 'list_price', 'category']),
                 unnest([product_id::VARCHAR, list_price::VARCHAR, category]) FROM dim_products
UNION ALL SELECT 'fct_orders', unnest(['order_id', 'customer_id', 'order_date', 'net_order_total', 'status_group']),
                 unnest([order_id::VARCHAR, customer_id_str, order_date::VARCHAR, net_order_total::VARCHAR,
                     status_group])
          FROM fct_orders
UNION ALL SELECT 'mart_revenue_by_category',
                 unnest(['month_start', 'product_category', 'net_revenue', 'pct_of_monthly_revenue']),
                 unnest([month_start::VARCHAR, product_category, net_revenue::VARCHAR, pct_of_monthly_revenue::VARCHAR])
          FROM mart_revenue_by_category
