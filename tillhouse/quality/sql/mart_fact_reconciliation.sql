WITH by_fact AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start,
           coalesce(sum(net_order_total::DECIMAL(20, 2)), 0) AS fact, count(*) FILTER (copies > 1) AS repeated_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM order_facts)
    GROUP BY ALL
), both_sides AS (
    SELECT *, (SELECT coalesce(sum(net_revenue::DECIMAL(20, 2)), 0) FROM mart_revenue_by_category AS m
               WHERE m.month_start IS NOT DISTINCT FROM by_fact.month_start) AS mart
    FROM by_fact
)
SELECT month_start, fact::DOUBLE AS fact_net, mart::DOUBLE AS mart_net, (fact - mart)::DOUBLE AS difference,
       abs(fact - mart) <= 0.01 AS agrees, repeated_rows
FROM both_sides
