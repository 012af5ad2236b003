"""Confirmation funnel for ingested streaming orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    to_date,
    unix_micros,
    when,
)

from tillhouse.functions.text import normalize_code


def order_funnel(stream_orders: DataFrame) -> DataFrame:
    """Compute confirmed, cancelled and open order counts and mean wait time by first pending date.

    The outcome depends only on status, and cancellation takes precedence over confirmation. Orders whose pending
    events have no event time fall back to their ingestion date. The wait ends at the earliest timestamped resolution,
    and is excluded if either timestamp is missing or producer clock skew makes it negative.
    """
    is_pending = col("status") == "pending"
    is_resolved = col("status").isin("cancelled", "confirmed")
    orders = (
        stream_orders.withColumn("status", expr(normalize_code("status")))
        .groupBy("order_id")
        .agg(
            F.min(when(is_pending, col("event_time"))).alias("placed_at"),
            F.min(when(is_pending, col("ingested_at"))).alias("stored_at"),
            F.min(when(is_resolved, col("event_time"))).alias("answered_at"),
            bool_or(when(is_resolved, col("status") == "cancelled")).alias(
                "is_cancelled"
            ),
        )
        .filter("stored_at IS NOT NULL")
    )
    wait_seconds = (unix_micros("answered_at") - unix_micros("placed_at")) / 1_000_000
    return (
        orders.groupBy(to_date(coalesce("placed_at", "stored_at")).alias("order_date"))
        .agg(
            count("*").alias("pending_orders"),
            count_if(~col("is_cancelled")).alias("confirmed_orders"),
            count_if("is_cancelled").alias("cancelled_orders"),
            count_if(isnull("is_cancelled")).alias("open_orders"),
            avg(when(wait_seconds >= 0, wait_seconds)).alias("mean_wait_seconds"),
        )
        .withColumn(
            "confirmation_rate", col("confirmed_orders") / col("pending_orders")
        )
    )
