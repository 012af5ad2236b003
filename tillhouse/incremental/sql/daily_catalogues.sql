WITH raw_products AS (SELECT * FROM product_records)
SELECT * FROM <cleaned_products>
QUALIFY row_number() OVER (PARTITION BY run_date, product_id
    ORDER BY title, category, description, image_url, price) = 1
