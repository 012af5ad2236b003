WITH raw_orders AS (SELECT * EXCLUDE (item_count) FROM load_raw_orders),
     current_totals AS (SELECT order_id, sum(net) AS total FROM <exact_lines> GROUP BY order_id)
SELECT order_id, net_order_total, total::DOUBLE AS calculated_total,
       abs(net_order_total::DECIMAL(20, 2) - total)::DOUBLE AS discrepancy
FROM order_facts JOIN current_totals USING (order_id)
WHERE abs(net_order_total::DECIMAL(20, 2) - total) > 0.01
