WITH monthly AS (
    SELECT month_start, product_category, product_id, sum(quantity) AS units, sum(net) AS net
    FROM categorised_lines WHERE month_start IS NOT NULL AND net IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM monthly
), paired AS (
    SELECT coalesce(a.month_start, b.month_start) AS month_start,
           coalesce(a.product_category, b.product_category) AS product_category,
           coalesce(a.net, 0) AS net_before, coalesce(b.net, 0) AS net_now,
           CASE WHEN a.units > 0 AND b.units > 0
                THEN round((b.units - a.units) * (a.net * 100)::BIGINT / a.units)::BIGINT * 0.01 END AS volume
    FROM earlier AS a
    FULL JOIN monthly AS b ON a.month_start = b.month_start AND a.product_id IS NOT DISTINCT FROM b.product_id
)
SELECT month_start, product_category, sum(net_before)::DOUBLE AS previous_net,
       coalesce(sum(volume), 0)::DOUBLE AS volume_effect,
       coalesce(sum(net_now - net_before - volume), 0)::DOUBLE AS price_effect,
       coalesce(sum(net_now - net_before) FILTER (volume IS NULL), 0)::DOUBLE AS range_effect,
       sum(net_now)::DOUBLE AS net_revenue
FROM paired
WHERE month_start > (SELECT min(month_start) FROM monthly) AND month_start <= (SELECT max(month_start) FROM monthly)
GROUP BY ALL
