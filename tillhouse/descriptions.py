"""Descriptions of the warehouse tables and columns, published as catalog comments."""

from __future__ import annotations

TABLES = {
    "raw_orders": "Orders as the order service sent them, typed but not cleaned. Repeats and gaps are kept.",
    "raw_products": "The catalogue as the product service sent it, typed but not cleaned.",
    "raw_customers": "Customer profiles as they were sent. A customer may have several versions.",
    "streaming_orders": "Every accepted order message from the bus, in the order of ingestion. Repeats are kept.",
    "stg_orders": "Orders that name both themselves and their buyer, with a tidy status. Repeats are kept.",
    "stg_products": "The cleaned catalogue, with one row per product.",
    "stg_customers": "The newest cleaned profile of each customer who has an email address.",
    "int_order_items": "One priced line for each item of each staged order, with its product's title and category.",
    "dim_customers": "One row per customer, with age, tenure and ordering history on the day of the build.",
    "dim_products": "One row per catalogue product, with its sales over all time.",
    "fct_orders": "One row per staged order, with calendar fields, money totals and the buyer's current address.",
    "mart_revenue_by_category": "Sales per calendar month and product category.",
}

# These descriptions apply to every table unless overridden in _COLUMN_OVERRIDES.
_COLUMNS = {
    "order_id": "The sender's number for the order. It repeats if the order was sent again.",
    "user_id": "The buyer's number. Written in decimal digits, it is their customer_id.",
    "date": "When the order was placed, in UTC.",
    "order_date": "The UTC day on which the order was placed; null if the sender gave none.",
    "products": "The ordered items as a JSON array of id, price, quantity, total and discountPercentage.",
    "status": "How far the order has come, such as pending, shipped or returned.",
    "product_id": "The product's number in the catalogue.",
    "title": "The product's display name.",
    "price": "The price that the catalogue lists, before any discount.",
    "description": "The catalogue's text about the product.",
    "category": "The catalogue section that the product belongs to.",
    "image": "The address of the product's picture.",
    "image_url": "The address of the product's picture.",
    "customer_id": "The customer's key. It is compared as text, so 07 is not 7.",
    "first_name": "The customer's given name.",
    "last_name": "The customer's family name.",
    "full_name": "Given and family name together; null if either is missing.",
    "email": "The customer's email address. Several accounts may share one.",
    "phone": "The customer's phone number, in whatever format they gave it.",
    "gender": "The gender that the customer stated; expected to be male, female or other.",
    "date_of_birth": "The customer's birthday.",
    "city": "The city in the customer's address.",
    "country": "The country in the customer's address.",
    "registered_at": "When this version of the profile was registered. The latest version counts.",
    "amount": "The value of the order.",
    "event_time": "When the event happened, by the sender's clock.",
    "ingested_at": "When the row was stored.",
    "loaded_at": "When the row was staged.",
    "product_title": "The product's name in the current catalogue; null if it is not listed.",
    "product_category": "The product's section in the current catalogue; null if it has none.",
    "quantity": "The number of units ordered.",
    "unit_price": "The price charged per unit, before the discount.",
    "discount_pct": "The discount in percent; null if the item states none.",
    "line_total": "The sender's own figure for price times quantity.",
    "discounted_line_total": "Price times quantity less the discount, rounded to cents.",
    "age_years": "The year of the build minus the year of birth.",
    "days_since_registration": "The days from the profile's registration to the build.",
    "total_orders": "How many different orders the customer has placed; 0 if none.",
    "first_order_date": "The day of the customer's first dated order.",
    "latest_order_date": "The day of the customer's most recent dated order.",
    "list_price": "The price that the catalogue lists, before any discount.",
    "orders_containing_product": "How many different orders include the product.",
    "total_units_sold": "The units of all the product's order lines.",
    "total_revenue": "What the product's order lines brought in after discounts.",
    "avg_selling_price": "The mean unit price of the product's order lines; null if it never sold.",
    "avg_discount_pct": "The mean discount of the order lines that state one.",
    "customer_id_str": "The buyer's number as text, for joining dim_customers.",
    "order_year": "The year of order_date.",
    "order_month": "The month of order_date, from 1 to 12.",
    "order_day_of_week": "The weekday of order_date, from 1 for Sunday to 7.",
    "status_group": "completed if shipped or delivered, failed if cancelled or returned, and otherwise in_progress.",
    "total_line_items": "The number of lines under this order id, over all its copies.",
    "total_quantity": "The units under this order id, over all its copies.",
    "gross_order_total": "The sum of the sender's line totals.",
    "net_order_total": "The order's value after discounts; null if it has no priced line.",
    "total_discount_amount": "The gross total minus the net total.",
    "customer_name": "The buyer's current full name; null for an unknown buyer.",
    "customer_city": "The buyer's current city; null for an unknown buyer.",
    "customer_country": "The buyer's current country; null for an unknown buyer.",
    "month_start": "The first day of the month; null for the undated orders.",
    "year": "The year of month_start.",
    "month": "The month of month_start, from 1 to 12.",
    "distinct_orders": "How many different orders bought from the category in the month.",
    "units_sold": "The units sold from the category in the month.",
    "distinct_customers": "How many different buyers bought from the category in the month.",
    "gross_revenue": "The sum of the senders' line totals.",
    "net_revenue": "The revenue after discounts.",
    "total_discount": "Gross minus net revenue.",
    "avg_unit_price": "The mean unit price of the order lines.",
    "revenue_per_unit": "Net revenue divided by the units sold.",
    "pct_of_monthly_revenue": "The category's percentage of its month's net revenue.",
}

_COLUMN_OVERRIDES = {
    (
        "fct_orders",
        "customer_id",
    ): "The buyer's number, which is user_id in the orders.",
    (
        "streaming_orders",
        "order_id",
    ): "The sender's key for the order. It has nothing to do with raw_orders.",
    (
        "mart_revenue_by_category",
        "product_category",
    ): "The catalogue section, or unknown for products without one.",
}


def column_description(table: str, column: str) -> str | None:
    """Return a column's description, or None if it has none or the table is not in ``TABLES``."""
    return (
        _COLUMN_OVERRIDES.get((table, column), _COLUMNS.get(column))
        if table in TABLES
        else None
    )
