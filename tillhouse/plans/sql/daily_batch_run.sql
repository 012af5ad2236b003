WITH raw_orders AS (SELECT * EXCLUDE (item_count) FROM load_raw_orders),
     raw_products AS (SELECT * FROM load_raw_products)
SELECT * FROM <mart_revenue_by_category>
