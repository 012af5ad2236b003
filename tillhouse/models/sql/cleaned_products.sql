-- Every bronze product row with an id, cleaned. Further columns of the input pass through.
SELECT * EXCLUDE (title, category, description, image, price),
       regexp_replace(title, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS title,
       lower(regexp_replace(category, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS category,
       regexp_replace(description, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS description,
       image AS image_url, price
FROM raw_products
WHERE product_id IS NOT NULL
