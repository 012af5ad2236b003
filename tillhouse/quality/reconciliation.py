"""Reconciliation checks that find row and amount discrepancies between tables or layers."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nvl2, when

from tillhouse.functions import money
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import Money
from tillhouse.models.items import discounted_total
from tillhouse.operators.id_sets import IdSet
from tillhouse.operators.joins import as_of_join, lookup_join
from tillhouse.operators.stages import with_pushdown_barrier, materialize

TOLERANCE = 0.01


def find_duplicate_orders(facts: DataFrame) -> DataFrame:
    """Return duplicate order IDs with their row counts."""
    return (
        facts.groupBy("order_id")
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_invalid_stream_orders(stream_orders: DataFrame) -> DataFrame:
    """Return the stored streaming orders that lack a positive amount, a customer ID or a product ID."""
    is_incomplete = reduce(
        or_, (col(name).isNull() for name in ("customer_id", "product_id", "amount"))
    )
    return stream_orders.filter(is_incomplete | (col("amount") <= 0))


def find_stale_order_totals(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return fact rows whose net total differs from the sum of the order's current lines by more than a cent."""
    candidate_ids = IdSet.of(_find_candidate_mismatches(facts, lines), "order_id")
    facts, lines = (candidate_ids.within(df, "order_id") for df in (facts, lines))
    current_totals = lines.groupBy("order_id").agg(
        money.total("discounted_line_total").alias("calculated_total")
    )
    discrepancy = F.abs(
        (
            Money.of_rounded("net_order_total") - Money.of_rounded("calculated_total")
        ).rounded()
    )
    return (
        lookup_join(
            facts.select("order_id", "net_order_total"),
            current_totals,
            "order_id",
            "inner",
        )
        .withColumn(
            "discrepancy",
            when(col("net_order_total") != col("calculated_total"), discrepancy),
        )
        .filter(col("discrepancy") > TOLERANCE)
    )


def reconcile_monthly_net_revenue(facts: DataFrame, mart: DataFrame) -> DataFrame:
    """Compare monthly net revenue between the order fact table and the mart.

    Duplicate orders cause differences because each duplicate fact row includes the lines of all
    copies. ``repeated_rows`` counts the month's fact rows that belong to duplicate orders.
    """
    order_totals = facts.groupBy("order_id", month_start()).agg(
        count("*").alias("rows"),
        *Money.of_rounded("net_order_total").sum().columns("fact"),
    )
    order_totals = materialize(order_totals)
    duplicate_orders = (
        order_totals.groupBy("order_id")
        .agg(F.sum("rows").alias("copies"))
        .filter("copies > 1")
    )
    fact_net = Money.read("fact").or_zero()
    mart_net = Money.read("mart").or_zero()
    fact_monthly = (
        lookup_join(order_totals, duplicate_orders, "order_id")
        .groupBy("month_start")
        .agg(
            *fact_net.sum().columns("fact"),
            F.sum(nvl2("copies", "rows", lit(0))).alias("repeated_rows"),
        )
    )
    mart_monthly = mart.groupBy("month_start").agg(
        *Money.of_rounded("net_revenue").sum().columns("mart")
    )
    difference = (fact_net - mart_net).rounded()
    return lookup_join(fact_monthly, mart_monthly, "month_start").select(
        "month_start",
        fact_net.rounded().alias("fact_net"),
        mart_net.rounded().alias("mart_net"),
        difference.alias("difference"),
        (F.abs(difference) <= TOLERANCE).alias("agrees"),
        "repeated_rows",
    )


def find_line_total_mismatches(lines: DataFrame) -> DataFrame:
    """Return order lines whose reported total differs from price times quantity by more than a cent."""
    difference = (
        Money.of("line_total") - Money.of_rounded("expected_total")
    ).unrounded()
    expected = lines.select(
        "order_id", "product_id", "quantity", "unit_price", "line_total"
    ).withColumn(
        "expected_total", expr(discounted_total("unit_price", "quantity", "0"))
    )
    mismatches = with_pushdown_barrier(expected).filter("line_total <> expected_total")
    return mismatches.withColumn("difference", difference).filter(
        F.abs("difference") > TOLERANCE
    )


def compare_catalogue_prices(lines: DataFrame, catalogues: DataFrame) -> DataFrame:
    """Compare each incoming line's price with the catalogue price as of its order date.

    ``lines`` and the daily ``catalogues`` both include the ``run_date`` on which they were ingested.
    """
    line_prices = materialize(
        lines.select("run_date", "order_id", "order_date", "product_id", "unit_price")
    )
    list_prices = catalogues.selectExpr(
        "product_id", "run_date AS catalog_date", "price AS catalog_price"
    )
    price_gap = (Money.of("unit_price") - Money.of("catalog_price")).rounded()
    return as_of_join(
        line_prices, list_prices, "product_id", "order_date", "catalog_date"
    ).withColumn("price_gap", price_gap)


def orphan_references(
    orders: DataFrame,
    lines: DataFrame,
    stream_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return customer and product foreign keys with no match in the staging tables, comparing keys as strings."""

    def find_orphan_keys(parent_keys: DataFrame, **relations: DataFrame) -> DataFrame:
        key_count_dfs = (
            foreign_keys.toDF("key")
            .groupBy("key")
            .agg(count("*").alias("row_count"))
            .filter("key IS NOT NULL")
            .select(
                lit(relation).alias("relation"),
                col("key").cast("string").alias("missing_key"),
                "row_count",
            )
            for relation, foreign_keys in relations.items()
        )
        join_condition = col("missing_key") == col("known").cast("string")
        return reduce(DataFrame.union, key_count_dfs).join(
            parent_keys.toDF("known"), join_condition, "left_anti"
        )

    missing_customers = find_orphan_keys(
        customers.select("customer_id"),
        order_customer=orders.select("user_id"),
        stream_customer=stream_orders.select("customer_id"),
    )
    missing_products = find_orphan_keys(
        products.select("product_id"),
        item_product=lines.select("product_id"),
        stream_product=stream_orders.select("product_id"),
    )
    return missing_customers.union(missing_products)


def _find_candidate_mismatches(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders whose totals may not match their lines. One compact shuffle of cent amounts rules out the rest."""

    def select_cents(df: DataFrame, amount_column: str, alias: str) -> DataFrame:
        cents = money.to_long_cents(amount_column)
        return df.filter(f"{amount_column} IS NOT NULL").select(
            "order_id", cents.alias(alias), cents.isNull().alias("large")
        )

    fact_cents = select_cents(facts, "net_order_total", "stated")
    line_cents = select_cents(lines, "discounted_line_total", "line")
    totals_match = "min(stated) = max(stated) AND min(stated) <=> try_sum(line)"
    is_candidate = expr(
        f"any(large) OR min(stated) IS NOT NULL AND any(line IS NOT NULL) AND NOT ({totals_match})"
    )
    grouped_by_order = fact_cents.unionByName(
        line_cents, allowMissingColumns=True
    ).groupBy("order_id")
    return grouped_by_order.agg(is_candidate.alias("is_doubtful")).filter("is_doubtful")
