"""Ranks, running totals and exact quantiles that never sort a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, zeroifnull

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task, so even a very large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(rank_col, row_number)
        .filter(col(rank_col) <= limit)
        .withColumn(rank_col, col(rank_col).cast("long"))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "place").drop("place")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_x`` and the group total ``overall_x`` for each measure ``x``.

    ``order_by`` must be unique in each ``within`` group. Rows are range-partitioned into evenly sized slices,
    each slice is summed independently, and only the per-slice totals are combined to compute offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    slice_keys = [*within, "slice"]
    slice_window = Window.partitionBy(*within).orderBy("slice")
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*slice_keys)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .select(
            *slice_keys,
            *(
                zeroifnull(F.sum(measure).over(preceding_slices)).alias(
                    f"running_{measure}"
                )
                for measure in measures
            ),
            *(
                F.sum(measure).over(all_slices).alias(f"overall_{measure}")
                for measure in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lookup_join(partitioned, offsets, slice_keys).withColumns(
        {
            f"running_{measure}": col(f"running_{measure}")
            + F.sum(measure).over(running_window)
            for measure in measures
        }
    )


def exact_quantiles(
    df: DataFrame, column: str, within: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return one row per group, where each named quantile q is the value at rank ceil(q * n) of n non-null values."""
    histogram = (
        df.filter(col(column).isNotNull())
        .groupBy(*within, column)
        .agg(count("*").alias("rows"))
    )
    quantile_conditions = {
        name: col("running_rows") * quantile.denominator
        >= col("overall_rows") * quantile.numerator
        for name, quantile in quantiles.items()
    }
    return (
        with_running_totals(histogram, [column], ["rows"], within)
        .groupBy(*within)
        .agg(
            *(
                F.min(when(condition, col(column))).alias(name)
                for name, condition in quantile_conditions.items()
            )
        )
    )
