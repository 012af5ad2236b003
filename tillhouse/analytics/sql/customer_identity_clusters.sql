WITH RECURSIVE accounts AS (
    SELECT customer_id, email, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM stg_customers
), links AS MATERIALIZED (
    SELECT a.customer_id AS source, b.customer_id AS target FROM accounts AS a JOIN accounts AS b USING (email)
    WHERE email <> ''
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts AS a JOIN accounts AS b USING (digits)
    WHERE trim(digits, '0') <> ''
), reachable AS (
    SELECT customer_id, customer_id AS other FROM accounts
    UNION
    SELECT customer_id, target FROM reachable JOIN links ON source = other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY customer_id
