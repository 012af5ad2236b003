-- The objects in the arrays of all usable responses.
WITH pages AS (
    SELECT 'orders' AS entity, run_date, response_id, try(body -> '$.carts') AS page FROM order_responses
    UNION ALL SELECT 'products', run_date, response_id, try(body -> '$.products') FROM product_responses
    UNION ALL SELECT 'customers', run_date, response_id, try(body -> '$.results') FROM customer_responses
), elements AS (
    SELECT entity, run_date, response_id,
           generate_subscripts(json_extract(page, '$[*]'), 1) AS position, unnest(json_extract(page, '$[*]')) AS record
    FROM pages WHERE json_type(page) = 'ARRAY'
)
SELECT * FROM elements WHERE json_type(record) = 'OBJECT'
