SELECT customer_id, first_name, last_name, full_name, email, phone, gender, date_of_birth,
       2026 - year(date_of_birth) AS age_years, city, country, registered_at,
       DATE '2026-04-05' - registered_at::DATE AS days_since_registration,
       count(DISTINCT order_id) AS total_orders, min(order_date) AS first_order_date,
       max(order_date) AS latest_order_date
FROM stg_customers LEFT JOIN stg_orders ON customer_id = user_id::VARCHAR
GROUP BY ALL
