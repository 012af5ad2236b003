SELECT entity, run_date,
       CASE WHEN regexp_full_match(record ->> 'id', '[+-]?\d+')
            THEN try_cast(record ->> 'id' AS BIGINT) END AS record_id,
       len(json_keys(record)) AS field_count
FROM source_records WHERE entity <> 'customers'
