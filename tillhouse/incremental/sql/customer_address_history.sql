WITH profiles AS (
    SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_records
), raw_customers AS (
    SELECT * REPLACE (coalesce(email, '') AS email), email IS NOT NULL AS has_email FROM profiles
), sequenced AS (
    SELECT *, row_number() OVER (
               PARTITION BY customer_id
               ORDER BY registered_at DESC, run_date DESC, has_email DESC,
                        first_name, last_name, email, phone, gender, date_of_birth, city, country
           ) AS age,
           CASE WHEN rank() OVER (PARTITION BY customer_id, registered_at ORDER BY run_date NULLS FIRST) > 1
                THEN greatest(registered_at::DATE, run_date)
                ELSE coalesce(registered_at::DATE, DATE '-infinity') END AS since
    FROM <cleaned_customers>
), effective AS (
    SELECT * FROM sequenced AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM sequenced WHERE customer_id = own.customer_id AND age < own.age AND since <= own.since
    )
), starts AS (
    SELECT * FROM effective
    WINDOW days AS (PARTITION BY customer_id ORDER BY since)
    QUALIFY row_number() OVER days = 1 OR city IS DISTINCT FROM lag(city) OVER days
         OR country IS DISTINCT FROM lag(country) OVER days
)
SELECT customer_id, row_number() OVER versions AS version_no, city, country,
       nullif(since, DATE '-infinity') AS valid_from, lead(since) OVER versions AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY customer_id ORDER BY since)
