SELECT product_category, count(*) AS line_count,
       CASE WHEN count(DISTINCT discount_pct) > 1 THEN regr_slope(quantity, discount_pct) END AS slope,
       CASE WHEN count(DISTINCT discount_pct) > 1 THEN regr_intercept(quantity, discount_pct) END AS intercept,
       CASE WHEN count(DISTINCT discount_pct) > 1 AND count(DISTINCT quantity) > 1
            THEN regr_r2(quantity, discount_pct) END AS r_squared
FROM categorised_lines
WHERE quantity > 0 AND discount_pct >= 0 AND discount_pct < 100
GROUP BY product_category
