SELECT * FROM raw_orders ANTI JOIN winning_orders USING (order_id)
UNION ALL BY NAME SELECT * FROM winning_orders
