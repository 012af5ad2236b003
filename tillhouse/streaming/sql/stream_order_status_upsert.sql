SELECT order_id, customer_id, product_id, amount, status, event_time, message_id
FROM parsed_messages WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, publish_time DESC, message_id DESC) = 1
