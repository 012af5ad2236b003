WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       pair_baskets / a.baskets AS confidence_a_to_b, pair_baskets / b.baskets AS confidence_b_to_a,
       pair_baskets * (SELECT count(DISTINCT order_id) FROM basket_members) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING pair_baskets >= 5
