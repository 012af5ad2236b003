SELECT * EXCLUDE (run_date) FROM product_records WHERE run_date = DATE '2026-04-05'
