SELECT month_start, product_category,
       row_number() OVER (PARTITION BY month_start, product_category ORDER BY sum(net) DESC, product_id) AS sales_rank,
       product_id, product_title, sum(net)::DOUBLE AS net_revenue, sum(quantity)::BIGINT AS units_sold
FROM categorised_lines
WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND net IS NOT NULL
GROUP BY month_start, product_category, product_id, product_title
QUALIFY sales_rank <= 5
