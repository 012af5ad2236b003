WITH histogram AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM (SELECT * FROM checked_values UNION ALL SELECT * FROM checked_gold_values)
    GROUP BY ALL
), counted AS (
    SELECT table_name, column_name, check_kind, severity, coalesce(sum(CASE check_kind
        WHEN 'not_null' THEN n * (value IS NULL)::INT
        WHEN 'unique' THEN (value IS NOT NULL AND n > 1)::INT
        WHEN 'accepted_values' THEN (NOT list_contains(accepted, value))::INT
        ELSE n * (try_cast(value AS DOUBLE) NOT BETWEEN 0 AND upper_limit)::INT
    END), 0)::BIGINT AS failures
    FROM declared_checks LEFT JOIN histogram USING (table_name, column_name)
    GROUP BY ALL
)
SELECT *, if(failures = 0, 'pass', severity) AS outcome FROM counted
