WITH fields AS (
    SELECT entity, run_date, all_records, first_run_date, record, unnest(json_keys(record)) AS field_name
    FROM (SELECT *, count(*) OVER (PARTITION BY entity, run_date) AS all_records,
                 min(run_date) OVER (PARTITION BY entity) AS first_run_date
          FROM source_records)
), counted AS (
    SELECT entity, run_date, field_name,
           CASE json_type(record, '$."' || field_name || '"')
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
               WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
           count(*) AS record_count, count(*) / min(all_records) AS record_share, min(first_run_date) AS first_run_date
    FROM fields GROUP BY ALL
)
SELECT * EXCLUDE (first_run_date),
       run_date > first_run_date
           AND run_date = min(run_date) OVER (PARTITION BY entity, field_name, json_type) AS is_new
FROM counted
