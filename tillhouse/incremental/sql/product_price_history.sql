WITH starts AS (
    SELECT * FROM daily_catalogues
    WINDOW listings AS (PARTITION BY product_id ORDER BY run_date)
    QUALIFY row_number() OVER listings = 1 OR price IS DISTINCT FROM lag(price) OVER listings
         OR category IS DISTINCT FROM lag(category) OVER listings
)
SELECT product_id, row_number() OVER versions AS version_no, price, category, run_date AS valid_from,
       lead(run_date) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY product_id ORDER BY run_date)
