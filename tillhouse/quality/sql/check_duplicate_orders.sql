SELECT order_id, count(*) AS row_count FROM order_facts GROUP BY ALL HAVING row_count > 1
