SELECT run_date, record ->> '$.login.uuid' AS customer_id, record ->> '$.name.first' AS first_name,
       record ->> '$.name.last' AS last_name, record ->> '$.email' AS email, record ->> '$.phone' AS phone,
       record ->> '$.gender' AS gender, record ->> '$.dob.date' AS date_of_birth, record ->> '$.location.city' AS city,
       record ->> '$.location.country' AS country, record ->> '$.registered.date' AS registered_at
FROM source_records WHERE entity = 'customers'
