SELECT DISTINCT * FROM stream_orders_ingest
