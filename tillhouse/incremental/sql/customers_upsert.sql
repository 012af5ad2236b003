WITH raw_customers AS (SELECT * RENAME (run_date AS source_run_date) FROM customer_records)
SELECT * FROM (SELECT * FROM stg_customers UNION ALL BY NAME SELECT * FROM <cleaned_customers>)
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY registered_at DESC, source_run_date DESC,
             first_name, last_name, full_name, email, phone, gender, date_of_birth, city, country
) = 1
