WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM exact_lines
), daily AS (
    SELECT order_date, count(DISTINCT order_id) AS order_count, coalesce(sum(net), 0) AS net
    FROM days LEFT JOIN exact_lines USING (order_date) GROUP BY ALL
)
SELECT order_date, order_count, net::DOUBLE AS net_revenue,
       (sum(net) OVER (ORDER BY order_date ROWS 6 PRECEDING))::DOUBLE AS net_7d,
       (sum(net) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date))::DOUBLE AS net_month_to_date
FROM daily
