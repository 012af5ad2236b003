SELECT m.month_start, m.product_category, m.net_revenue,
       a.net_revenue AS previous_month_net, b.net_revenue AS previous_year_net,
       CASE WHEN a.net_revenue > 0 THEN round(m.net_revenue - a.net_revenue, 2) / a.net_revenue END AS month_growth,
       CASE WHEN b.net_revenue > 0 THEN round(m.net_revenue - b.net_revenue, 2) / b.net_revenue END AS year_growth
FROM mart_revenue_by_category AS m
LEFT JOIN mart_revenue_by_category AS a
    ON a.product_category = m.product_category AND a.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN mart_revenue_by_category AS b
    ON b.product_category = m.product_category AND b.month_start = m.month_start - INTERVAL 12 MONTH
WHERE m.month_start IS NOT NULL
