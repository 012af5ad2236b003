"""Approximate aggregates from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.models.gold import or_unknown
from tillhouse.operators.calendar import explode_trailing_windows

# 2^14 HyperLogLog (HLL) registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000

# Per-task sketches are first merged into this many groups, so that no task merges more than a few thousand.
_SKETCH_GROUPS = 1024


def reach_summaries(items: DataFrame) -> DataFrame:
    """Aggregate line counts and HLL sketches of distinct orders and customers per month and category."""
    return items.groupBy(month_start(), or_unknown("product_category")).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("order_id", SKETCH_PRECISION).alias("orders"),
        hll_sketch_agg("user_id", SKETCH_PRECISION).alias("customers"),
    )


def category_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers over a month-category cube, using only :func:`reach_summaries`."""
    grain = lit(["month_category", "month", "category", "total"])[grouping_id()]
    return (
        summaries.cube("month_start", "product_category")
        .agg(
            grain.alias("grain"),
            F.sum("line_count").alias("line_count"),
            _estimate_distinct_count(col("orders")).alias("approx_orders"),
            _estimate_distinct_count(col("customers")).alias("approx_customers"),
        )
        .filter("line_count > 0")
        .select(
            "grain",
            "month_start",
            "product_category",
            "line_count",
            "approx_orders",
            "approx_customers",
        )
    )


def active_customers(
    orders: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers in the trailing windows ending on each date that has orders."""
    daily_sketches = (
        orders.filter("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        )
    )
    return (
        explode_trailing_windows(daily_sketches, "order_date", max(window_days))
        .groupBy("order_date")
        .agg(
            expr("max(rows) FILTER (WHERE days_ago = 0) AS order_rows"),
            *(
                _estimate_distinct_count(
                    when(col("days_ago") < days, col("users"))
                ).alias(f"active_{days}d")
                for days in window_days
            ),
        )
        .filter("order_rows IS NOT NULL")
    )


def order_value_quantiles(
    facts: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the net order total per month and status group."""
    quantiles = percentile_approx(
        "net_order_total", [level / 100 for level in percentiles], QUANTILE_ACCURACY
    )
    return (
        facts.filter("net_order_total IS NOT NULL")
        .groupBy(month_start(), "status_group")
        .agg(
            count("*").alias("order_rows"),
            *(
                quantiles[index].alias(f"p{level}")
                for index, level in enumerate(percentiles)
            ),
        )
    )


def heavy_hitters(stream_orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all customers and products with at least ``min_share`` of the rows, and none below half that share.

    A single scan builds a frequent-items sketch per column, with enough counters to keep the error well
    below ``min_share / 4``. Values are reported if their estimated share is at least ``0.75 * min_share``.
    """
    top_k = round(2 / min_share)
    num_counters = round(50 / min_share)
    key_kinds = ("customer", "product")
    salted = stream_orders.withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
    agg_exprs = [
        "count(*) AS rows",
        *(
            f"approx_top_k_accumulate({kind}_id, {num_counters}) AS {kind}"
            for kind in key_kinds
        ),
    ]
    partial_sketches = salted.groupBy("group").agg(*map(expr, agg_exprs)).drop("group")
    # Spark fails when combining zero sketches, so always include an empty one.
    estimates = partial_sketches.union(
        stream_orders.limit(0).selectExpr(*agg_exprs)
    ).selectExpr(
        "sum(rows) AS total_rows",
        *(
            f"approx_top_k_estimate(approx_top_k_combine({kind}, {num_counters}), {top_k}) AS {kind}"
            for kind in key_kinds
        ),
    )
    return (
        estimates.unpivot("total_rows", key_kinds, "key_kind", "top")
        .selectExpr("key_kind", "inline(top) AS (key_value, approx_rows)", "total_rows")
        .filter(col("approx_rows") >= 0.75 * min_share * col("total_rows"))
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))
