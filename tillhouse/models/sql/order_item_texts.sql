-- Every bronze order's array elements with their scalar values as text.
WITH unwrapped AS (
    SELECT *, CASE WHEN try(json_type(products)) = 'VARCHAR' THEN try(products ->> '$') ELSE products END AS text
    FROM raw_orders
), arrays AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'ARRAY' THEN try(json_extract(text, '$[*]')) END AS elements
    FROM unwrapped
), items AS (
    SELECT * EXCLUDE (text, elements), len(elements) AS item_count,
           generate_subscripts(elements, 1) AS item_position, unnest(elements) AS item
    FROM arrays
), scalars AS (
    SELECT *, [
        CASE WHEN json_type(item, '$.' || key) NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN item ->> ('$.' || key) END
        FOR key IN ['id', 'quantity', 'price', 'total', 'discountPercentage']
    ] AS texts
    FROM items
)
SELECT * EXCLUDE (texts), texts[1] AS id, texts[2] AS quantity, texts[3] AS price, texts[4] AS total,
       texts[5] AS discount
FROM scalars
