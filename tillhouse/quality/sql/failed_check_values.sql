SELECT table_name, column_name, check_kind, value AS failed_value, count(*) AS row_count
FROM declared_checks JOIN checked_values USING (table_name, column_name)
WHERE value IS NOT NULL
  AND (check_kind = 'unique' OR check_kind = 'accepted_values' AND NOT list_contains(accepted, value))
GROUP BY ALL
HAVING check_kind <> 'unique' OR row_count > 1
