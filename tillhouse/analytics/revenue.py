"""Revenue by time, product, geography, status and discount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    month,
    to_date,
    try_divide,
    when,
    year,
)

from tillhouse.functions import money
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import Money
from tillhouse.functions.scalars import finite_or_null
from tillhouse.functions.text import normalize_code
from tillhouse.models.gold import FAILED_STATUSES, net_amount, or_unknown
from tillhouse.operators.calendar import fill_missing_days, explode_trailing_windows
from tillhouse.operators.distinct import count_ids_and_sum
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import (
    first_per_key,
    with_running_totals,
    top_per_group,
)
from tillhouse.operators.stages import materialize, materialize_and_measure

# Exclusive upper bound on the cumulative revenue percentage of higher-ranked products. The rest are class C.
ABC_LIMITS = {"A": 80, "B": 95}


def daily_trend(lines: DataFrame) -> DataFrame:
    """Compute order count and net revenue per calendar day, with rolling seven-day and month-to-date totals."""
    dated_lines = lines.filter("order_date IS NOT NULL")
    net = Money.read("net")
    daily = count_ids_and_sum(
        dated_lines, ["order_date"], {"orders": "order_id"}, net_amount().parts("net")
    )
    gap_filled = fill_missing_days(materialize(daily), "order_date").fillna(0)
    mtd_window = Window.partitionBy(month_start()).orderBy("order_date")
    return (
        explode_trailing_windows(gap_filled, "order_date", 7)
        .groupBy("order_date")
        .agg(
            expr("max(orders) FILTER (WHERE days_ago = 0) AS order_count"),
            *net.when(col("days_ago") == 0).sum().columns("net"),
            net.sum().rounded().alias("net_7d"),
        )
        .filter("order_count IS NOT NULL")
        .select(
            "order_date",
            "order_count",
            net.rounded().alias("net_revenue"),
            "net_7d",
            net.sum(mtd_window).rounded().alias("net_month_to_date"),
        )
    )


def category_growth(mart: DataFrame) -> DataFrame:
    """Compute each category's revenue growth relative to exactly one and twelve calendar months earlier."""
    month_window = Window.partitionBy("product_category").orderBy(
        year("month_start") * 12 + month("month_start")
    )

    def compute_growth(baseline_col: str) -> Column:
        change = Money.of_rounded("net_revenue") - Money.of_rounded(baseline_col)
        return when(col(baseline_col) > 0, change.rounded() / col(baseline_col))

    return (
        mart.filter("month_start IS NOT NULL")
        .select(
            "month_start",
            "product_category",
            "net_revenue",
            F.max("net_revenue")
            .over(month_window.rangeBetween(-1, -1))
            .alias("previous_month_net"),
            F.max("net_revenue")
            .over(month_window.rangeBetween(-12, -12))
            .alias("previous_year_net"),
        )
        .withColumns(
            {
                "month_growth": compute_growth("previous_month_net"),
                "year_growth": compute_growth("previous_year_net"),
            }
        )
    )


def revenue_bridge(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month net revenue change into three effects that reconcile exactly.

    For products with positive units in both months, ``volume_effect`` is the change in units at the
    previous month's net price and ``price_effect`` is the remainder. The change for all other
    products (new or discontinued) is attributed to ``range_effect``.
    """
    monthly = (
        lines.filter(
            "order_date IS NOT NULL AND unit_price IS NOT NULL AND quantity IS NOT NULL"
        )
        .groupBy(month_start(), "product_id")
        .agg(F.sum("quantity").alias("units"), *net_amount().sum().columns("net"))
    )
    monthly, month_bounds = materialize_and_measure(
        monthly, first=F.min("month_start"), last=F.max("month_start")
    )
    net = Money.read("net")
    previous_net = Money.read("before")
    is_current_month = col("months_ago") == 0
    month_pairs = (
        monthly.withColumn("months_ago", explode(lit([0, 1])))
        .withColumn("month_start", add_months("month_start", "months_ago"))
        .filter(
            (col("month_start") > month_bounds["first"])
            & (col("month_start") <= month_bounds["last"])
        )
        .groupBy("month_start", "product_id")
        .agg(
            F.sum(when(is_current_month, col("units"))).alias("units"),
            F.sum(when(~is_current_month, col("units"))).alias("units_before"),
            *net.when(is_current_month).sum().or_zero().columns("net"),
            *net.when(~is_current_month).sum().or_zero().columns("before"),
        )
    )
    sold_both_months = expr("(units > 0 AND units_before > 0) IS TRUE")
    units_delta = expr("units - units_before")
    month_pairs = month_pairs.withColumn(
        "volume",
        when(
            sold_both_months, previous_net.times(units_delta).per(col("units_before"))
        ),
    )
    amounts = {
        "previous_net": previous_net,
        "volume_effect": Money.of_rounded("volume"),
        "price_effect": (net - previous_net - Money.of_rounded("volume")).when(
            sold_both_months
        ),
        "range_effect": (net - previous_net).when(~sold_both_months),
        "net_revenue": net,
    }
    return (
        lookup_join(
            month_pairs,
            products.selectExpr("product_id", "category AS product_category"),
            "product_id",
        )
        .groupBy("month_start", or_unknown("product_category"))
        .agg(
            *(
                amount.sum().or_zero().rounded().alias(name)
                for name, amount in amounts.items()
            )
        )
    )


def top_products(lines: DataFrame, products: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` products by net revenue per month and category."""
    sales = (
        lines.filter("product_id IS NOT NULL AND order_date IS NOT NULL")
        .filter("unit_price IS NOT NULL AND quantity IS NOT NULL")
        .groupBy(month_start(), "product_id")
        .agg(
            money.total("discounted_line_total").alias("net_revenue"),
            F.sum("quantity").alias("units_sold"),
        )
    )
    product_lookup = products.selectExpr(
        "product_id", "title AS product_title", "category AS product_category"
    )
    enriched = lookup_join(sales, product_lookup, "product_id").withColumn(
        "product_category", or_unknown("product_category")
    )
    group_cols = ["month_start", "product_category"]
    return top_per_group(
        enriched, group_cols, [desc("net_revenue"), "product_id"], top_k, "sales_rank"
    ).select(
        *group_cols,
        "sales_rank",
        "product_id",
        "product_title",
        "net_revenue",
        "units_sold",
    )


def by_geography(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, customers and net revenue at city, country and grand total level.

    Lines are pre-aggregated per order before being joined to customers and expanded to the three levels. An
    order id may have customers in several locations, so distinct counts are not additive across cities.
    """
    order_totals = (
        lines.groupBy("order_id", "user_id")
        .agg(*net_amount().sum().columns("net"))
        .withColumn("customer_id", col("user_id").cast("string"))
    )
    stack_expr = (
        "stack(3, 'city', country, city, 'country', country, NULL, 'total', NULL, NULL)"
    )
    stacked = (
        lookup_join(
            order_totals,
            customers.select("customer_id", "country", "city"),
            "customer_id",
        )
        .select(*order_totals.columns, or_unknown("country"), or_unknown("city"))
        .selectExpr(
            *order_totals.columns, f"{stack_expr} AS (geo_level, country, city)"
        )
    )
    group_cols = ["geo_level", "country", "city"]
    id_cols = {"order_count": "order_id", "customer_count": "user_id"}
    totals = count_ids_and_sum(
        stacked, group_cols, id_cols, Money.read("net").parts("net")
    )
    return totals.select(
        *group_cols,
        *id_cols,
        Money.read("net").or_zero().rounded().alias("net_revenue"),
    )


def status_mix(facts: DataFrame) -> DataFrame:
    """Compute the monthly share and value of completed, failed and open orders."""
    status_totals = facts.groupBy(month_start(), "status_group").agg(
        count("*").alias("order_rows"),
        money.total("net_order_total").alias("net_total"),
        count("net_order_total").alias("priced_rows"),
    )
    return status_totals.select(
        "month_start",
        "status_group",
        "order_rows",
        (
            col("order_rows")
            / F.sum("order_rows").over(Window.partitionBy("month_start"))
        ).alias("row_share"),
        "net_total",
        try_divide("net_total", "priced_rows").alias("avg_order_value"),
    )


def abc_classes(product_dimension: DataFrame) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share. Negative revenue counts as 0."""
    measures = Money.of_rounded("greatest(total_revenue, 0D)").parts("revenue") | {
        "products": lit(1)
    }
    revenues = materialize(
        product_dimension.select("product_id", "total_revenue").withColumns(measures)
    )
    ranked = with_running_totals(
        revenues, [desc("total_revenue"), "product_id"], list(measures)
    )
    running_total = Money.read("running_revenue")
    grand_total = Money.read("overall_revenue")
    scaled_prior_total = (running_total - Money.read("revenue")).times(100)
    class_exprs = [
        when((scaled_prior_total - grand_total.times(limit)).rounded() < 0, name)
        for name, limit in ABC_LIMITS.items()
    ]
    return ranked.select(
        "product_id",
        "total_revenue",
        col("running_products").alias("revenue_rank"),
        try_divide(running_total.rounded(), grand_total.rounded()).alias(
            "cumulative_share"
        ),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )


def discount_bands(items: DataFrame) -> DataFrame:
    """Aggregate units and revenue by category and discount band."""
    discount = col("discount_pct")
    band = (
        when(discount.isNull(), "missing")
        .when(~discount.between(0, 100), "invalid")
        .when(discount == 0, "none")
        .when(discount < 10, "low")
        .when(discount < 20, "medium")
        .otherwise("high")
    )
    measures = {
        "line_count": lit(1),
        "units_sold": col("quantity"),
        "counted_lines": col("quantity").isNotNull().cast("int"),
        **net_amount().parts("net"),
    }
    group_cols = [or_unknown("product_category"), band.alias("discount_band")]
    return count_ids_and_sum(
        items, group_cols, {"order_count": "order_id"}, measures
    ).select(
        "product_category",
        "discount_band",
        "line_count",
        "order_count",
        "units_sold",
        Money.read("net").rounded().alias("net_revenue"),
        try_divide("units_sold", "counted_lines").alias("avg_quantity"),
    )


def unified_sales(lines: DataFrame, stream_orders: DataFrame) -> DataFrame:
    """Full outer join batch and streaming sales by date and product. Product ids are compared as strings.

    Batch lines from failed orders are excluded. Streaming orders are deduplicated to their latest timestamped event.
    """
    batch_sales = (
        lines.filter("order_date IS NOT NULL AND product_id IS NOT NULL")
        .filter(col("status").isNull() | ~col("status").isin(*FAILED_STATUSES))
        .groupBy(
            col("order_date").alias("sale_date"),
            col("product_id").cast("string").alias("product_id"),
        )
        .agg(
            count_distinct("order_id").alias("batch_orders"),
            money.total("discounted_line_total").alias("batch_revenue"),
        )
    )
    latest_first = [
        desc_nulls_last(name)
        for name in ("event_time", "ingested_at", "status", "product_id", "amount")
    ]
    stream_sales = (
        first_per_key(
            stream_orders.filter("event_time IS NOT NULL"), ["order_id"], latest_first
        )
        .filter(
            f"{finite_or_null('amount')} > 0 AND NOT {normalize_code('status')} <=> 'cancelled'"
        )
        .groupBy(to_date("event_time").alias("sale_date"), "product_id")
        .agg(
            count("*").alias("stream_orders"),
            Money.of("amount").sum().rounded().alias("stream_revenue"),
        )
    )
    return batch_sales.join(stream_sales, ["sale_date", "product_id"], "full").fillna(0)
