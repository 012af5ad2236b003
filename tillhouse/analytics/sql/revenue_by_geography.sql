WITH placed AS (
    SELECT coalesce(country, 'unknown') AS country, coalesce(city, 'unknown') AS city, order_id, user_id, net
    FROM exact_lines LEFT JOIN stg_customers ON customer_id = user_id::VARCHAR
)
SELECT ['city', 'country', '', 'total'][grouping(country, city) + 1] AS geo_level, country, city,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS customer_count,
       coalesce(sum(net), 0)::DOUBLE AS net_revenue
FROM placed
GROUP BY ROLLUP (country, city)
HAVING count(*) > 0
