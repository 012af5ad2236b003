SELECT line.*, product.title AS product_title, coalesce(product.category, 'unknown') AS product_category
FROM exact_lines AS line LEFT JOIN stg_products AS product USING (product_id)
