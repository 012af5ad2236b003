WITH mix AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, status_group, count(*) AS order_rows,
           sum(net_order_total::DECIMAL(20, 2))::DOUBLE AS net_total,
           avg(net_order_total::DECIMAL(20, 2)) AS avg_order_value
    FROM order_facts GROUP BY ALL
)
SELECT month_start, status_group, order_rows, order_rows / sum(order_rows) OVER (PARTITION BY month_start) AS row_share,
       net_total, avg_order_value
FROM mix
