-- The priced lines of the staged orders, in decimals. Further columns of the input pass through.
WITH typed AS (
    SELECT * EXCLUDE (date, status, products, item, item_count, item_position, id, quantity, price, total, discount),
           date::DATE AS order_date,
           lower(regexp_replace(status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS status,
           try_cast(id AS BIGINT) AS product_id, try_cast(quantity AS BIGINT) AS quantity,
           try_cast(price AS DECIMAL(20, 6)) AS unit_price, try_cast(discount AS DECIMAL(20, 6)) AS discount_pct,
           try_cast(total AS DECIMAL(20, 6)) AS line_total
    FROM order_item_texts
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT *, round(unit_price * quantity * (100 - coalesce(discount_pct, 0)) * 0.01, 2) AS net,
       date_trunc('month', order_date)::DATE AS month_start
FROM typed
