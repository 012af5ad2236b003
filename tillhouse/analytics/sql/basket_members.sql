SELECT DISTINCT order_id, product_id FROM exact_lines WHERE product_id IS NOT NULL
