-- DuckDB counts edits in bytes, so each pair's characters are first mapped to one byte each.
WITH named AS (
    SELECT customer_id, date_of_birth, city, string_split(lower(full_name), '') AS letters
    FROM stg_customers WHERE first_name <> '' AND last_name <> '' AND city <> ''
), pairs AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.letters AS a_letters, b.letters AS b_letters,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM named AS a JOIN named AS b USING (date_of_birth, city)
    WHERE a.customer_id < b.customer_id
)
SELECT customer_a, customer_b,
       levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a_letters], ''),
                   array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b_letters], '')) AS name_distance
FROM pairs WHERE name_distance <= 2
