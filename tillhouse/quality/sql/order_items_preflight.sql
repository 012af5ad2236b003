WITH unwrapped AS (
    SELECT *, CASE WHEN try(json_type(products)) = 'VARCHAR' THEN try(products ->> '$') ELSE products END AS text
    FROM raw_orders
), problems AS (
    SELECT order_id, user_id, NULL::BIGINT AS item_position,
           CASE WHEN products IS NULL THEN 'null_products'
                WHEN try(json_type(text)) IS DISTINCT FROM 'ARRAY' THEN 'not_array'
                WHEN try(json_array_length(text)) = 0 THEN 'empty_array' END AS problem
    FROM unwrapped
    UNION ALL
    SELECT order_id, user_id, item_position, unnest(CASE WHEN json_type(item) = 'OBJECT' THEN [
        CASE WHEN id IS NULL THEN 'no_id' WHEN NOT regexp_full_match(id, '[+-]?\d+') THEN 'bad_id' END,
        CASE WHEN quantity IS NULL THEN 'no_quantity'
             WHEN NOT regexp_full_match(quantity, '[+-]?\d+') THEN 'bad_quantity' END,
        CASE WHEN isfinite(try_cast(price AS DOUBLE)) IS NOT TRUE THEN 'no_price' END
    ] ELSE ['not_object'] END)
    FROM order_item_texts
)
SELECT * FROM problems WHERE problem IS NOT NULL
