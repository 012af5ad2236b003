WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.product_id AS source, b.product_id AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM basket_members AS a JOIN basket_members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
), ranks AS (
    SELECT 0 AS step, source AS product_id, count(*) AS neighbours, count(*) OVER () AS n, 1 / n AS score
    FROM links GROUP BY source
    UNION ALL
    SELECT step + 1, target, count(*), n, 0.15 / n + 0.85 * sum(score * share)
    FROM ranks JOIN links ON source = product_id
    WHERE step < 20
    GROUP BY step, target, n
)
SELECT product_id, neighbours, score FROM ranks WHERE step = 20
