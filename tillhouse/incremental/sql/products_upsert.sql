SELECT * RENAME (run_date AS last_seen_date)
FROM (SELECT * FROM stg_products UNION ALL BY NAME SELECT * FROM daily_catalogues)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY run_date DESC) = 1
