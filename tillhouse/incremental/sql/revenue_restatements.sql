WITH moves AS (
    SELECT *, 'replaced' AS effect FROM raw_orders SEMI JOIN winning_orders USING (order_id)
    UNION ALL SELECT *, 'amended' FROM winning_orders SEMI JOIN stg_orders USING (order_id)
    UNION ALL SELECT *, 'new' FROM winning_orders ANTI JOIN stg_orders USING (order_id)
), raw_orders AS (SELECT * FROM moves)
SELECT month_start,
       coalesce(sum(net) FILTER (effect = 'new'), 0)::DOUBLE AS new_net,
       coalesce(sum(net) FILTER (effect = 'amended'), 0)::DOUBLE AS amended_net,
       coalesce(sum(net) FILTER (effect = 'replaced'), 0)::DOUBLE AS replaced_net,
       coalesce(sum(if(effect = 'replaced', -net, net)), 0)::DOUBLE AS net_change
FROM <exact_lines>
GROUP BY month_start
