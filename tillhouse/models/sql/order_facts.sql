WITH totals AS (
    SELECT order_id, count(*) AS total_line_items, sum(quantity)::BIGINT AS total_quantity,
           round(sum(line_total), 2)::DOUBLE AS gross_order_total, sum(net)::DOUBLE AS net_order_total,
           round(sum(line_total) - sum(net), 2)::DOUBLE AS total_discount_amount
    FROM exact_lines GROUP BY order_id
)
SELECT order_id, user_id AS customer_id, user_id::VARCHAR AS customer_id_str, order_date,
       year(order_date) AS order_year, month(order_date) AS order_month, dayofweek(order_date) + 1 AS order_day_of_week,
       status,
       CASE status WHEN 'delivered' THEN 'completed' WHEN 'shipped' THEN 'completed'
                   WHEN 'cancelled' THEN 'failed' WHEN 'returned' THEN 'failed' ELSE 'in_progress' END AS status_group,
       totals.* EXCLUDE (order_id)
FROM stg_orders LEFT JOIN totals USING (order_id)
