WITH ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(revenue) OVER best_first AS through,
           sum(revenue) OVER () AS overall
    FROM (SELECT product_id, total_revenue, greatest(total_revenue, 0)::DECIMAL(20, 2) AS revenue FROM dim_products)
    WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
)
SELECT product_id, total_revenue, revenue_rank, through::DOUBLE / nullif(overall, 0)::DOUBLE AS cumulative_share,
       CASE WHEN through - revenue < 0.80 * overall THEN 'A' WHEN through - revenue < 0.95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
