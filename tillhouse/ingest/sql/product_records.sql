SELECT run_date, (record ->> 'id')::BIGINT AS product_id, record ->> 'title' AS title,
       (record ->> 'price')::DOUBLE AS price,
       record ->> 'description' AS description, record ->> 'category' AS category, record ->> 'image' AS image
FROM source_records WHERE entity = 'products'
