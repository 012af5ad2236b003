SELECT * FROM cleaned_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY registered_at DESC, first_name, last_name, full_name, email, phone, gender, date_of_birth, city, country
) = 1
