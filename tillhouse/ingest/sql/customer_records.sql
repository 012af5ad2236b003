SELECT * REPLACE (date_of_birth::TIMESTAMPTZ AS date_of_birth, registered_at::TIMESTAMPTZ AS registered_at)
FROM extract_customers
