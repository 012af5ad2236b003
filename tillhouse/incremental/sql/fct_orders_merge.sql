WITH raw_orders AS (SELECT * FROM merged_orders)
SELECT * FROM <fct_orders>
