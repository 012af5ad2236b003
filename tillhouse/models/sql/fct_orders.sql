SELECT fact.*, full_name AS customer_name, city AS customer_city, country AS customer_country
FROM order_facts AS fact LEFT JOIN stg_customers AS customer ON customer.customer_id = fact.customer_id_str
