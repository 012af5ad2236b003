SELECT run_date, response_id, position, (record ->> 'id')::BIGINT AS order_id, (record ->> 'userId')::BIGINT AS user_id,
       (record ->> 'date')::TIMESTAMPTZ AS date,
       coalesce(nullif((record -> 'products')::VARCHAR, 'null'), '[]') AS products, 'unknown' AS status
FROM source_records WHERE entity = 'orders'
