SELECT * FROM cleaned_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY title, category, description, image_url, price) = 1
