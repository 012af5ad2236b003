SELECT product_category,
       CASE WHEN discount_pct IS NULL THEN 'missing' WHEN discount_pct < 0 OR discount_pct > 100 THEN 'invalid'
            WHEN discount_pct >= 20 THEN 'high' WHEN discount_pct >= 10 THEN 'medium' WHEN discount_pct > 0 THEN 'low'
            ELSE 'none' END AS discount_band,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
       sum(net)::DOUBLE AS net_revenue, avg(quantity) AS avg_quantity
FROM categorised_lines GROUP BY ALL
