"""Gold models: customer and product dimensions, the order fact table and the monthly category mart.

``orders``, ``products`` and ``customers`` are the staging models, ``lines`` are priced order lines, and
``items`` are order lines enriched with product title and category. Set ``stored`` when the lines are
materialized and cheap to scan repeatedly, which allows a plan with far less shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_diff,
    dayofweek,
    desc_nulls_last,
    expr,
    lit,
    month,
    to_date,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import Money
from tillhouse.operators.distinct import count_ids_and_sum, compute_partial_aggregates
from tillhouse.operators.joins import lookup_join
from tillhouse.periods import or_today

COMPLETED_STATUSES = ("delivered", "shipped")
FAILED_STATUSES = ("cancelled", "returned")
UNKNOWN = "unknown"

# The customer id as a numeric user id, or null if it is not a canonical integer string.
CUSTOMER_USER_ID = "if(string(try_cast(customer_id AS BIGINT)) = customer_id, try_cast(customer_id AS BIGINT), NULL)"

_PRODUCT_COUNTS = {"orders": "order_id"}
_ORDER_HEADER = ("order_id", "user_id", "order_date", "status")


def or_unknown(column: str) -> Column:
    """Replace nulls in a string column with ``unknown``, keeping the column name."""
    return coalesce(column, lit(UNKNOWN)).alias(column)


def net_amount() -> Money:
    """Return an order line's revenue after discount."""
    return Money.of_rounded("discounted_line_total")


def dim_customers(
    customers: DataFrame, orders: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build the customer dimension with order statistics, and age and tenure at ``as_of`` (default: today).

    Age is the difference in calendar years. Orders are matched to customers by comparing ``customer_id``
    with ``user_id`` cast to a string.
    """
    join_condition = col("customer_id") == col("user_id").cast("string")
    return build_customers_as_of(
        customers.join(aggregate_buyer_activity(orders), join_condition, "left"), as_of
    )


def aggregate_buyer_activity(orders: DataFrame) -> DataFrame:
    """Compute the order count and the first and latest order dates per user id."""
    return orders.groupBy("user_id").agg(
        count_distinct("order_id").alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("latest_order_date"),
    )


def build_customers_as_of(customers: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build :func:`dim_customers` from profiles already joined with :func:`aggregate_buyer_activity`."""
    as_of_date = lit(or_today(as_of))
    return customers.select(
        "customer_id",
        "first_name",
        "last_name",
        "full_name",
        "email",
        "phone",
        "gender",
        "date_of_birth",
        (year(as_of_date) - year("date_of_birth")).cast("long").alias("age_years"),
        "city",
        "country",
        "registered_at",
        date_diff(as_of_date, to_date("registered_at"))
        .cast("long")
        .alias("days_since_registration"),
        zeroifnull("total_orders").alias("total_orders"),
        "first_order_date",
        "latest_order_date",
        "loaded_at",
    )


def dim_products(
    products: DataFrame, lines: DataFrame, stored: bool = False
) -> DataFrame:
    """Build the product dimension with sales metrics. Unsold products have zero totals and null averages."""
    return join_product_sales(products, product_sales(lines, stored))


def product_sales(lines: DataFrame, stored: bool = False) -> DataFrame:
    """Aggregate counts and unrounded sums per sold product. Results are additive across disjoint sets of orders."""
    return count_ids_and_sum(
        lines, ["product_id"], _PRODUCT_COUNTS, _sales_measures(), stored
    )


def product_sales_summands(
    stored_lines: DataFrame, count_orders: bool = True
) -> DataFrame:
    """Return partial aggregates that give :func:`product_sales` when summed per product."""
    return compute_partial_aggregates(
        stored_lines,
        ["product_id"],
        _PRODUCT_COUNTS if count_orders else {},
        _sales_measures(),
    )


def join_product_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Build :func:`dim_products` from precomputed :func:`product_sales`."""
    return products.join(sales, "product_id", "left").select(
        "product_id",
        "title",
        "category",
        "description",
        "image_url",
        col("price").alias("list_price"),
        zeroifnull("orders").alias("orders_containing_product"),
        zeroifnull("units_sold").alias("total_units_sold"),
        Money.read("net").or_zero().rounded().alias("total_revenue"),
        _mean("unit_price").alias("avg_selling_price"),
        _mean("discount_pct").alias("avg_discount_pct"),
        "loaded_at",
    )


def order_facts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the order fact table without the customer name and address.

    Totals are aggregated by order id, so each duplicate of an order includes the lines of all its
    duplicates. Totals are null for orders with no lines.
    """
    return _with_derived_columns(_with_totals(orders, lines))


def fct_orders(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the order fact table with date parts, status group, order totals and customer attributes.

    Only customer ids that are canonical integer strings can match, so the join key is the numeric user id.
    """
    return _with_derived_columns(
        lookup_join(
            _with_totals(orders, lines), select_buyer_addresses(customers), "user_id"
        )
    )


def select_buyer_addresses(customers: DataFrame) -> DataFrame:
    """Select the fact table's customer attributes by user id, dropping customers without a valid one."""
    return customers.select(
        expr(CUSTOMER_USER_ID).alias("user_id"),
        col("full_name").alias("customer_name"),
        col("city").alias("customer_city"),
        col("country").alias("customer_country"),
    ).filter("user_id IS NOT NULL")


def sort_for_storage(facts: DataFrame) -> DataFrame:
    """Sort orders by customer within each partition so that repeated names and addresses compress well."""
    return facts.sortWithinPartitions("customer_id", "order_id")


def mart_revenue_by_category(items: DataFrame, stored: bool = False) -> DataFrame:
    """Aggregate volume, revenue, averages and share of monthly revenue by month and category.

    Lines without an order date are grouped under a null month.
    """
    id_columns = {"distinct_orders": "order_id", "distinct_customers": "user_id"}
    measures = _sales_measures() | Money.of("line_total").parts("gross")
    monthly = count_ids_and_sum(
        items,
        [month_start(), or_unknown("product_category")],
        id_columns,
        measures,
        stored,
    )
    gross = Money.read("gross", with_rest=True)
    net = Money.read("net")
    return monthly.select(
        "month_start",
        year("month_start").cast("long").alias("year"),
        month("month_start").cast("long").alias("month"),
        "product_category",
        "distinct_orders",
        "units_sold",
        "distinct_customers",
        gross.rounded().alias("gross_revenue"),
        net.rounded().alias("net_revenue"),
        (gross - net).rounded().alias("total_discount"),
        _mean("unit_price").alias("avg_unit_price"),
        _mean("discount_pct").alias("avg_discount_pct"),
        net.per(col("units_sold")).alias("revenue_per_unit"),
        net.percent_of(net.sum(Window.partitionBy("month_start"))).alias(
            "pct_of_monthly_revenue"
        ),
    )


def sort_for_report(mart: DataFrame) -> DataFrame:
    """Sort the mart by month, then net revenue, both descending. Stored tables do not preserve row order."""
    return mart.orderBy(
        desc_nulls_last("month_start"),
        desc_nulls_last("net_revenue"),
        "product_category",
    )


def _with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    sums = lines.groupBy("order_id").agg(
        count("*").alias("total_line_items"),
        F.sum("quantity").alias("total_quantity"),
        *Money.of("line_total").sum().columns("gross"),
        *net_amount().sum().columns("net"),
    )
    gross = Money.read("gross", with_rest=True)
    net = Money.read("net")
    totals = sums.select(
        "order_id",
        "total_line_items",
        "total_quantity",
        gross.rounded().alias("gross_order_total"),
        net.rounded().alias("net_order_total"),
        (gross - net).rounded().alias("total_discount_amount"),
    )
    return lookup_join(orders.select(*_ORDER_HEADER), totals, "order_id")


def _with_derived_columns(orders: DataFrame) -> DataFrame:
    """Add the columns derived from the order header. Applied after the joins to avoid shuffling them."""
    status_group = (
        when(col("status").isin(*COMPLETED_STATUSES), "completed")
        .when(col("status").isin(*FAILED_STATUSES), "failed")
        .otherwise("in_progress")
    )
    return orders.select(
        "order_id",
        col("user_id").alias("customer_id"),
        col("user_id").cast("string").alias("customer_id_str"),
        "order_date",
        year("order_date").cast("long").alias("order_year"),
        month("order_date").cast("long").alias("order_month"),
        dayofweek("order_date").cast("long").alias("order_day_of_week"),
        "status",
        status_group.alias("status_group"),
        *(column for column in orders.columns if column not in _ORDER_HEADER),
    )


def _sales_measures() -> dict[str, Column]:
    """Return the additive per-line measures used to compute units sold, net revenue and averages."""
    measures = {"units_sold": col("quantity"), **net_amount().parts("net")}
    for column in ("unit_price", "discount_pct"):
        measures |= {
            f"{column}_count": col(column).isNotNull().cast("long"),
            **Money.of(column).parts(column),
        }
    return measures


def _mean(column: str) -> Column:
    return Money.read(column, with_rest=True).per(col(f"{column}_count"))
