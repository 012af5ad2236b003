WITH line_totals AS (SELECT order_id, sum(net) AS total FROM exact_lines GROUP BY order_id),
counted AS (
    SELECT 'fct_orders', 'order_id', 'no_duplicate_orders', 'error', count(*) AS failures FROM check_duplicate_orders
    UNION ALL
    SELECT 'fct_orders', 'net_order_total', 'revenue_matches_items', 'error', count(*)
    FROM order_facts JOIN line_totals USING (order_id) WHERE abs(net_order_total::DECIMAL(20, 2) - total) > 0.01
    UNION ALL
    SELECT 'streaming_orders', 'amount', 'valid_amounts', 'error', count(*) FROM check_stream_amounts
)
SELECT * FROM column_check_report
UNION ALL SELECT *, if(failures = 0, 'pass', 'error') FROM counted
