"""Silver models: cleaned orders, products and customers, and priced line items.

Each model is defined once, as a function that builds a SELECT from table names. The warehouse publishes
that SQL as a view, and the function of the same name without ``_sql`` runs it on DataFrames. Throughout,
``carry`` lists extra input columns to pass through, such as a run date, and ``loaded_at`` is the load
timestamp, which defaults to the query time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.json_values import unwrap_json_string
from tillhouse.functions.scalars import finite_or_null
from tillhouse.functions.sql_text import run_sql_on_dataframes, timestamp_or_now
from tillhouse.functions.text import normalize_code, to_title_case, trim_whitespace
from tillhouse.models.items import discounted_total, parse_typed_items
from tillhouse.operators.stages import broadcast_if_small, repartition_if_small

PRODUCT_ATTRIBUTES = ("title", "category", "description", "image_url", "price")
CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "full_name",
    "email",
    "phone",
    "gender",
    "date_of_birth",
    "city",
    "country",
)

# The columns of each model, in SELECT order.
VIEW_COLUMNS = {
    "stg_orders": (
        "order_id",
        "user_id",
        "order_date",
        "status",
        "products",
        "loaded_at",
    ),
    "stg_products": ("product_id", *PRODUCT_ATTRIBUTES, "loaded_at"),
    "stg_customers": (
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "registered_at",
        "loaded_at",
    ),
    "int_order_items": (
        *(
            "order_id",
            "user_id",
            "order_date",
            "status",
            "product_id",
            "product_title",
            "product_category",
        ),
        *(
            "quantity",
            "unit_price",
            "discount_pct",
            "line_total",
            "discounted_line_total",
        ),
    ),
}


def stg_orders_sql(
    raw_orders: str, loaded_at: datetime | None = None, carry: Sequence[str] = ()
) -> str:
    """Build SQL for orders with non-null order and user ids. Duplicates are kept for the quality checks to detect."""
    return f"""
        SELECT {_column_prefix_sql(carry)} order_id, user_id,
               CAST(date AS DATE) AS order_date,
               {normalize_code("status")} AS status,
               products,
               {timestamp_or_now(loaded_at)} AS loaded_at
        FROM {raw_orders}
        WHERE order_id IS NOT NULL AND user_id IS NOT NULL
    """


def stg_products_sql(
    raw_products: str,
    loaded_at: datetime | None = None,
    carry: Sequence[str] = (),
    per: Sequence[str] = (),
) -> str:
    """Build SQL that cleans and deduplicates products.

    Bronze has no version column, so the first row in ascending attribute order is kept.
    """
    cleaned = f"""
        SELECT {_column_prefix_sql([*per, *carry])} product_id,
               {trim_whitespace("title")} AS title,
               {normalize_code("category")} AS category,
               {trim_whitespace("description")} AS description,
               image AS image_url,
               price
        FROM {raw_products}
        WHERE product_id IS NOT NULL
    """
    return _first_per_key_sql(
        cleaned,
        [*per, "product_id"],
        _ascending_order_sql(PRODUCT_ATTRIBUTES),
        loaded_at,
    )


def stg_customers_sql(
    raw_customers: str,
    loaded_at: datetime | None = None,
    carry: Sequence[str] = (),
    per: Sequence[str] = (),
) -> str:
    """Build SQL for each customer's latest cleaned profile with a non-null email.

    Ties are broken by ascending attribute order.
    """
    cleaned = f"""
        SELECT {_column_prefix_sql([*per, *carry])} customer_id, first_name, last_name,
               first_name || ' ' || last_name AS full_name,
               {normalize_code("email")} AS email,
               {trim_whitespace("phone")} AS phone,
               {normalize_code("gender")} AS gender,
               CAST(date_of_birth AS DATE) AS date_of_birth,
               {to_title_case("city")} AS city,
               {to_title_case("country")} AS country,
               registered_at
        FROM (
            SELECT * EXCEPT (first_name, last_name),
                   {to_title_case("first_name")} AS first_name,
                   {to_title_case("last_name")} AS last_name
            FROM {raw_customers}
            WHERE customer_id IS NOT NULL AND email IS NOT NULL
        )
    """
    newest_first = (
        f"registered_at DESC NULLS LAST, {_ascending_order_sql(CUSTOMER_ATTRIBUTES)}"
    )
    return _first_per_key_sql(cleaned, [*per, "customer_id"], newest_first, loaded_at)


def order_lines_sql(orders: str, carry: Sequence[str] = ()) -> str:
    """Build SQL that explodes staged orders into one priced line per item.

    A missing discount stays null but is treated as 0 in the discounted total.
    """
    return f"""
        SELECT *, {discounted_total("unit_price", "quantity", "coalesce(discount_pct, 0)")} AS discounted_line_total
        FROM (
            SELECT {_column_prefix_sql(carry)} order_id, user_id, order_date, status,
                   item.id AS product_id,
                   item.quantity,
                   {finite_or_null("item.price")} AS unit_price,
                   {finite_or_null("item.discountPercentage")} AS discount_pct,
                   {finite_or_null("item.total")} AS line_total
            FROM (SELECT *, {unwrap_json_string("products")} AS item_array FROM {orders})
            LATERAL VIEW inline({parse_typed_items("item_array")}) item
        )
    """


def int_order_items_sql(lines: str, products: str) -> str:
    """Build SQL that enriches priced order lines with product title and category.

    The join is null-safe for the reason given in :func:`tillhouse.operators.joins.lookup_join`.
    """
    return f"""
        SELECT order_id, user_id, order_date, status, line.product_id,
               product.title AS product_title,
               product.category AS product_category,
               quantity, unit_price, discount_pct, line_total, discounted_line_total
        FROM {lines} AS line
        LEFT JOIN {products} AS product ON line.product_id <=> product.product_id
    """


def stg_orders(
    raw_orders: DataFrame, loaded_at: datetime | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Clean bronze orders."""
    return run_sql_on_dataframes(
        stg_orders_sql, raw_orders, loaded_at=loaded_at, carry=carry
    )


def stg_products(
    raw_products: DataFrame,
    loaded_at: datetime | None = None,
    carry: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Clean and deduplicate bronze products. ``per`` lists extra key columns that distinguish catalogues."""
    return run_sql_on_dataframes(
        stg_products_sql, raw_products, loaded_at=loaded_at, carry=carry, per=per
    )


def stg_customers(
    raw_customers: DataFrame,
    loaded_at: datetime | None = None,
    carry: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Clean bronze customer profiles and keep the latest per customer, within each ``per`` group if given."""
    return run_sql_on_dataframes(
        stg_customers_sql, raw_customers, loaded_at=loaded_at, carry=carry, per=per
    )


def order_lines(orders: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Explode staged orders into priced lines, for consumers that need no product attributes."""
    return run_sql_on_dataframes(
        order_lines_sql, repartition_if_small(orders), carry=carry
    )


def int_order_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich :func:`order_lines` with title and category from the staged products."""
    return run_sql_on_dataframes(int_order_items_sql, lines, products)


def build_category_lookup(products: DataFrame) -> DataFrame:
    """Build the product lookup for :func:`int_order_items` when titles are unused downstream.

    A small lookup is broadcast to avoid shuffling the order lines.
    """
    return broadcast_if_small(
        products.select("product_id", "title", "category"), unused=["title"]
    )


def _first_per_key_sql(
    query: str, keys: Sequence[str], order: str, loaded_at: datetime | None
) -> str:
    """Build SQL that keeps the first row per key and adds ``loaded_at``.

    Spark also applies the rank limit before the shuffle, so heavily duplicated keys do not cause skew.
    """
    return f"""
        SELECT * EXCEPT (place), {timestamp_or_now(loaded_at)} AS loaded_at
        FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {order}) AS place FROM ({query}))
        WHERE place = 1
    """


def _ascending_order_sql(columns: Sequence[str]) -> str:
    return ", ".join(f"{column} ASC NULLS LAST" for column in columns)


def _column_prefix_sql(columns: Sequence[str]) -> str:
    return "".join(f"{column}, " for column in columns)
