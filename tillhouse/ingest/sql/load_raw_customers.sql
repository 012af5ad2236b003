SELECT * EXCLUDE (run_date) FROM customer_records WHERE run_date = DATE '2026-04-05'
