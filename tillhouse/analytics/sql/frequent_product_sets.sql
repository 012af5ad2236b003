WITH total AS (SELECT count(DISTINCT order_id) AS n, greatest(5, n / 1000) AS needed FROM basket_members),
twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS ids
    FROM basket_members AS a JOIN basket_members AS b USING (order_id)
    WHERE b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= (SELECT needed FROM total)
), threes AS (
    SELECT order_id, list_append(twos.ids, product_id) AS ids FROM twos JOIN basket_members USING (order_id)
    WHERE product_id > twos.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY twos.ids, product_id) >= (SELECT needed FROM total)
), fours AS (
    SELECT order_id, list_append(threes.ids, product_id) AS ids FROM threes JOIN basket_members USING (order_id)
    WHERE product_id > threes.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY threes.ids, product_id) >= (SELECT needed FROM total)
)
SELECT array_to_string(ids, ',') AS product_set, len(ids) AS set_size, count(*) AS basket_count,
       basket_count / (SELECT n FROM total) AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY ids
