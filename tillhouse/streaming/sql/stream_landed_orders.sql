SELECT * FROM bronze_replace_run_date
