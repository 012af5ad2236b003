SELECT order_id, user_id, date, products, status,
       CASE WHEN json_type(products) = 'ARRAY' THEN json_array_length(products)::BIGINT END AS item_count
FROM order_records WHERE run_date = DATE '2026-04-05'
