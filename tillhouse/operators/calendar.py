"""Operators on daily time series. Inputs are pre-aggregated, so their size is bounded by the number of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence


def fill_missing_days(daily: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each missing date between the minimum and maximum of ``date_col``."""
    date_spine = daily.agg(
        sequence(F.min(date_col), F.max(date_col)).alias("days")
    ).select(explode("days").alias(date_col))
    return date_spine.join(daily, date_col, "left")


def explode_trailing_windows(
    daily: DataFrame, date_col: str, window_days: int
) -> DataFrame:
    """Replicate each row for every trailing window of ``window_days`` days that contains it.

    ``date_col`` becomes the window's end date and ``days_ago`` is the row's offset from it. Grouping by
    ``date_col`` then computes rolling aggregates in parallel, where a window function would use a single task.
    """
    exploded = daily.withColumn(
        "days_ago", explode(sequence(lit(0), lit(window_days - 1)))
    )
    return exploded.withColumn(date_col, date_add(date_col, col("days_ago")))
