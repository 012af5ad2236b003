SELECT order_id, user_id, order_date, status, product_id, title AS product_title, category AS product_category,
       quantity,
       unit_price::DOUBLE AS unit_price, discount_pct::DOUBLE AS discount_pct, line_total::DOUBLE AS line_total,
       net::DOUBLE AS discounted_line_total
FROM exact_lines LEFT JOIN stg_products USING (product_id)
