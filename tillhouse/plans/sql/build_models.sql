WITH amounts AS (
    SELECT 'stg_orders' AS model_name, NULL::DOUBLE AS amount FROM stg_orders
    UNION ALL SELECT 'stg_products', NULL FROM stg_products
    UNION ALL SELECT 'stg_customers', NULL FROM stg_customers
    UNION ALL SELECT 'int_order_items', discounted_line_total FROM int_order_items
    UNION ALL SELECT 'dim_customers', NULL FROM dim_customers
    UNION ALL SELECT 'dim_products', total_revenue FROM dim_products
    UNION ALL SELECT 'fct_orders', net_order_total FROM fct_orders
    UNION ALL SELECT 'mart_revenue_by_category', net_revenue FROM mart_revenue_by_category
), models AS (
    SELECT unnest(['stg_orders', 'stg_products', 'stg_customers', 'int_order_items']) AS model_name,
           'silver' AS layer, 'view' AS stored_as
    UNION ALL
    SELECT unnest(['dim_customers', 'dim_products', 'fct_orders', 'mart_revenue_by_category']), 'gold', 'table'
)
SELECT models.*, count(amounts.model_name) AS row_count, sum(amount::DECIMAL(20, 2))::DOUBLE AS net_total
FROM models LEFT JOIN amounts USING (model_name)
GROUP BY ALL
