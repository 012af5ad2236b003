"""Explicit schemas for the input tables. The library never infers a schema from data."""

RAW_ORDERS_SCHEMA = (
    "order_id bigint, user_id bigint, date timestamp, products string, status string"
)

RAW_PRODUCTS_SCHEMA = "product_id bigint, title string, price double, description string, category string, image string"

RAW_CUSTOMERS_SCHEMA = (
    "customer_id string, first_name string, last_name string, email string, phone string, gender string, "
    "date_of_birth timestamp, city string, country string, registered_at timestamp"
)

ORDER_EVENTS_SCHEMA = "order_id string, customer_id string, product_id string, amount double, status string, event_time timestamp"

EVENT_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "amount",
    "status",
    "event_time",
)

STREAMING_ORDERS = f"{ORDER_EVENTS_SCHEMA}, ingested_at timestamp"

ORDER_MESSAGES = "message_id bigint, publish_time timestamp, data binary"

RESPONSES = "response_id bigint, run_date date, body string"

BRONZE_SCHEMAS = {
    "raw_orders": RAW_ORDERS_SCHEMA,
    "raw_products": RAW_PRODUCTS_SCHEMA,
    "raw_customers": RAW_CUSTOMERS_SCHEMA,
    "streaming_orders": STREAMING_ORDERS,
}

INPUT_SCHEMAS = BRONZE_SCHEMAS | {
    "order_messages": ORDER_MESSAGES,
    "order_responses": RESPONSES,
    "product_responses": RESPONSES,
    "customer_responses": RESPONSES,
}

# Timestamp column used to measure freshness, for each input table that has one.
TIME_COLUMNS = {
    "raw_orders": "date",
    "raw_customers": "registered_at",
    "streaming_orders": "ingested_at",
    "order_messages": "publish_time",
}
