-- Each table gets one extra row of nulls, so that the columns of an empty table are listed too.
WITH cells AS (
    SELECT 'raw_orders' AS table_name, * FROM (
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT NULL AS order_id)
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products' AS table_name, * FROM (
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM (SELECT * FROM raw_products UNION ALL BY NAME SELECT NULL AS product_id)
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers' AS table_name, * FROM (
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT NULL AS customer_id)
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'streaming_orders' AS table_name, * FROM (
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM (SELECT * FROM streaming_orders UNION ALL BY NAME SELECT NULL AS order_id)
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), judged AS (
    SELECT table_name, column_name, cell.kind = 'VARCHAR' AS is_text, cell.text AS value,
           count(cell.text) OVER (PARTITION BY table_name, column_name, cell.text) AS value_rows,
           regexp_full_match(cell.text, '[\pZ\t-\r\x85]*') AS blank,
           regexp_matches(cell.text, '^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]$') AS padded
    FROM cells
)
SELECT table_name, column_name, count(*) - 1 AS row_count, count(*) - 1 - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, max(value_rows) AS top_value_rows,
       CASE WHEN is_text THEN count(*) FILTER (blank) END AS blank_count,
       CASE WHEN is_text THEN count(*) FILTER (padded AND NOT blank) END AS padded_count,
       CASE WHEN is_text THEN max(length(value)) END AS max_length
FROM judged
GROUP BY table_name, column_name, is_text
