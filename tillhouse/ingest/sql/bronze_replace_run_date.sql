SELECT run_date, order_id, user_id, date, status,
       CASE WHEN json_type(products) = 'ARRAY' THEN json_array_length(products)::BIGINT END AS item_count
FROM order_records
