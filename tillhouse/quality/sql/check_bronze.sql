SELECT * FROM column_check_report WHERE starts_with(table_name, 'raw_')
