WITH touched AS (
    SELECT date::DATE AS order_date FROM winning_orders
    UNION SELECT order_date FROM stg_orders SEMI JOIN winning_orders USING (order_id)
), raw_orders AS (SELECT * FROM merged_orders)
SELECT *, EXISTS (SELECT 1 FROM touched
WHERE date_trunc('month', order_date)::DATE IS NOT DISTINCT FROM month_start) AS refreshed
FROM <mart_revenue_by_category>
