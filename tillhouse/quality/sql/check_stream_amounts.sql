SELECT * FROM streaming_orders WHERE (amount > 0 AND customer_id || product_id IS NOT NULL) IS NOT TRUE
