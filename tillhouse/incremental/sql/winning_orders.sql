SELECT order_id, user_id, date, products, status
FROM order_records
WHERE order_id IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_date DESC, response_id DESC, position DESC) = 1
