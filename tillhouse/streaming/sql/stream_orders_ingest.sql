SELECT order_id, customer_id, product_id, amount, status, event_time FROM parsed_messages WHERE reason IS NULL
