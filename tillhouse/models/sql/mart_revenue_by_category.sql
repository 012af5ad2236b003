SELECT month_start, year(month_start) AS year, month(month_start) AS month, product_category,
       count(DISTINCT order_id) AS distinct_orders, sum(quantity)::BIGINT AS units_sold,
       count(DISTINCT user_id) AS distinct_customers,
       round(sum(line_total), 2)::DOUBLE AS gross_revenue, sum(net)::DOUBLE AS net_revenue,
       round(sum(line_total) - sum(net), 2)::DOUBLE AS total_discount,
       round((sum(unit_price) * 1000000)::BIGINT // count(unit_price) * 0.000001, 2)::DOUBLE AS avg_unit_price,
       round((sum(discount_pct) * 1000000)::BIGINT // count(discount_pct) * 0.000001, 2)::DOUBLE AS avg_discount_pct,
       round((sum(net) * 1000)::BIGINT // nullif(units_sold, 0) * 0.001, 2)::DOUBLE AS revenue_per_unit,
       round((sum(net) * 10000000)::BIGINT
             // nullif((sum(sum(net)) OVER (PARTITION BY month_start) * 100)::BIGINT, 0) * 0.001, 2)::DOUBLE
           AS pct_of_monthly_revenue
FROM categorised_lines
GROUP BY month_start, product_category
