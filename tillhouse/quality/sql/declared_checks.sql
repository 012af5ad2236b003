-- The 46 column checks, with the accepted values or the upper limit where they have one.
SELECT table_name, column_name, unnest(string_split(kinds, ' ')) AS check_kind, severity,
       string_split(accepted, ' ') AS accepted,
       CASE column_name WHEN 'pct_of_monthly_revenue' THEN 100 ELSE 'Infinity'::DOUBLE END AS upper_limit
FROM (VALUES
    ('raw_orders', 'order_id', 'not_null unique', 'error', NULL),
    ('raw_orders', 'user_id', 'not_null', 'error', NULL),
    ('raw_products', 'product_id', 'not_null unique', 'error', NULL),
    ('raw_customers', 'customer_id', 'not_null unique', 'error', NULL),
    ('raw_customers', 'email', 'not_null', 'error', NULL),
    ('stg_orders', 'order_id', 'not_null unique', 'error', NULL),
    ('stg_orders', 'user_id', 'not_null', 'error', NULL),
    ('stg_orders', 'products', 'not_null', 'error', NULL),
    ('stg_orders', 'status', 'accepted_values', 'error',
        'pending processing shipped delivered cancelled returned unknown'),
    ('stg_products', 'product_id', 'not_null unique', 'error', NULL),
    ('stg_products', 'category', 'not_null', 'error', NULL),
    ('stg_products', 'price', 'not_null expression', 'error', NULL),
    ('stg_customers', 'customer_id', 'not_null unique', 'error', NULL),
    ('stg_customers', 'email', 'not_null unique', 'error', NULL),
    ('stg_customers', 'gender', 'accepted_values', 'error', 'male female other'),
    ('dim_customers', 'customer_id', 'not_null unique', 'error', NULL),
    ('dim_customers', 'email', 'not_null unique', 'error', NULL),
    ('dim_customers', 'total_orders', 'not_null expression', 'error', NULL),
    ('dim_products', 'product_id', 'not_null unique', 'error', NULL),
    ('dim_products', 'list_price', 'not_null expression', 'error', NULL),
    ('dim_products', 'category', 'not_null', 'error', NULL),
    ('fct_orders', 'order_id', 'not_null unique', 'error', NULL),
    ('fct_orders', 'customer_id', 'not_null', 'error', NULL),
    ('fct_orders', 'order_date', 'not_null', 'warn', NULL),
    ('fct_orders', 'net_order_total', 'not_null expression', 'warn', NULL),
    ('fct_orders', 'status_group', 'accepted_values', 'error', 'completed failed in_progress'),
    ('mart_revenue_by_category', 'month_start', 'not_null', 'warn', NULL),
    ('mart_revenue_by_category', 'product_category', 'not_null', 'error', NULL),
    ('mart_revenue_by_category', 'net_revenue', 'not_null expression', 'error', NULL),
    ('mart_revenue_by_category', 'pct_of_monthly_revenue', 'expression', 'error', NULL)
) AS checks(table_name, column_name, kinds, severity, accepted)
