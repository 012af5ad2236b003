SELECT DISTINCT order_id, customer_id, product_id, amount, status, event_time, clean_status, exact_amount
FROM parsed_messages WHERE reason IS NULL
