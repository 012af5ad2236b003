WITH raw_orders AS (SELECT * EXCLUDE (item_count) FROM load_raw_orders),
     raw_customers AS (SELECT * FROM load_raw_customers)
SELECT * FROM <fct_orders>
