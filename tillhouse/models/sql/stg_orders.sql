SELECT order_id, user_id, date::DATE AS order_date,
       lower(regexp_replace(status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS status,
       products
FROM raw_orders
WHERE order_id IS NOT NULL AND user_id IS NOT NULL
