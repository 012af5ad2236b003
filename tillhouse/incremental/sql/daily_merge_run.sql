WITH raw_orders AS (SELECT * FROM merged_orders),
raw_customers AS (SELECT * EXCLUDE (full_name, source_run_date) FROM customers_upsert),
raw_products AS (SELECT * EXCLUDE (last_seen_date) RENAME (image_url AS image) FROM products_upsert),
run_dates AS (
    SELECT run_date FROM order_responses UNION SELECT run_date FROM product_responses
    UNION SELECT run_date FROM customer_responses
), gold AS (
    SELECT 'dim_customers' AS table_name,
           * REPLACE (coalesce((SELECT max(run_date) FROM run_dates) - registered_at::DATE, days_since_registration)
                      AS days_since_registration)
    FROM <dim_customers>
    UNION ALL BY NAME SELECT 'dim_products' AS table_name, * FROM <dim_products>
    UNION ALL BY NAME SELECT 'fct_orders' AS table_name, * REPLACE (customer_id_str AS customer_id) FROM <fct_orders>
    UNION ALL BY NAME SELECT 'mart_revenue_by_category' AS table_name, * FROM <mart_revenue_by_category>
)
SELECT table_name, order_id, customer_id, order_date, status, total_line_items, net_order_total, customer_name,
       customer_city, customer_country, city, days_since_registration, total_orders, latest_order_date, product_id,
       category, list_price, orders_containing_product, total_revenue, month_start, product_category, distinct_orders,
       distinct_customers, units_sold, net_revenue, pct_of_monthly_revenue
FROM gold
