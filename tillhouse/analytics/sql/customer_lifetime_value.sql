WITH favourites AS (
    SELECT user_id, product_category AS favourite_category FROM categorised_lines GROUP BY user_id, product_category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY coalesce(sum(net), 0) DESC, product_category) = 1
)
SELECT user_id, count(DISTINCT order_id) AS order_count, coalesce(sum(net), 0)::DOUBLE AS net_spend,
       coalesce(sum(net) FILTER (status IN ('cancelled', 'returned')), 0)::DOUBLE AS failed_spend,
       net_spend / order_count AS avg_order_value, favourite_category
FROM exact_lines JOIN favourites USING (user_id)
GROUP BY user_id, favourite_category
