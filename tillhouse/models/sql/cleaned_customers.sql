-- Every bronze profile with an id and an email, cleaned. Further columns of the input pass through.
WITH trimmed AS (
    SELECT * EXCLUDE (first_name, last_name, email, phone, gender, city, country),
           regexp_replace(COLUMNS(['first_name', 'last_name', 'email', 'phone', 'gender', 'city', 'country']),
                          '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND email IS NOT NULL
), cased AS (
    SELECT *, [
        CASE WHEN text = '' THEN '' ELSE array_to_string([
            CASE WHEN i = 1 OR regexp_matches(text[i - 1], '[\pZ\t-\r\x85]')
                      OR contains('[](){}/|\<>!?@"^#$&~_,.:;*%+-', text[i - 1])
                 THEN upper(text[i]) ELSE lower(text[i]) END
            FOR i IN generate_series(1, length(text))
        ], '') END
        FOR text IN [first_name, last_name, city, country]
    ] AS names
    FROM trimmed
)
SELECT customer_id, names[1] AS first_name, names[2] AS last_name, names[1] || ' ' || names[2] AS full_name,
       lower(email) AS email, phone, lower(gender) AS gender, date_of_birth::DATE AS date_of_birth,
       names[3] AS city, names[4] AS country,
       * EXCLUDE (customer_id, first_name, last_name, email, phone, gender, date_of_birth, city, country, names)
FROM cased
