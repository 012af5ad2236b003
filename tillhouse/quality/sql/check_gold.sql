SELECT * FROM column_check_report WHERE left(table_name, 4) NOT IN ('raw_', 'stg_')
