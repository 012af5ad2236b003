-- Every message with its typed fields, and the reason if it is rejected.
WITH decoded AS (
    SELECT *, try(decode(data)) AS text FROM order_messages
), bodies AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body FROM decoded
), scalars AS (
    SELECT *, [
        CASE WHEN json_type(body, '$.' || key) NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
             THEN body ->> ('$.' || key) END
        FOR key IN ['order_id', 'customer_id', 'product_id', 'amount', 'status', 'event_time']
    ] AS texts
    FROM bodies
), typed AS (
    SELECT *, texts[1] AS order_id, texts[2] AS customer_id, texts[3] AS product_id,
           CASE WHEN regexp_full_match(texts[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(texts[4] AS DOUBLE) END AS amount,
           try_cast(texts[4] AS DECIMAL(24, 8)) AS exact_amount, texts[5] AS status,
           CASE WHEN regexp_full_match(texts[6], '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?')
                THEN try_cast(texts[6] AS TIMESTAMPTZ) END AS event_time
    FROM scalars
)
SELECT * EXCLUDE (text, body, texts),
       lower(regexp_replace(status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS clean_status,
       CASE WHEN text IS NULL THEN 'bad_encoding' WHEN body IS NULL THEN 'not_json_object'
            WHEN order_id || customer_id || product_id || (body ->> 'amount') IS NULL THEN 'missing_field'
            WHEN isfinite(amount) IS NOT TRUE THEN 'bad_amount'
            WHEN event_time IS NULL AND (body ->> 'event_time') IS NOT NULL THEN 'bad_event_time' END AS reason
FROM typed
