SELECT message_id, publish_time, reason, hex(data) AS data_hex FROM parsed_messages WHERE reason IS NOT NULL
