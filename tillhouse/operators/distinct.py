"""Exact distinct counts of integer ids, computed by shuffling bitmaps instead of individual ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, shiftright

# Bitmap-only rows pack 2 ** 3 consecutive words, which share one copy of the grouping keys.
_WORD_RUN_BITS = 3


def bitmap_word_index(id_column: str) -> Column:
    """Return the index of the 64-bit bitmap word that contains the id, aliased as ``word``."""
    return shiftright(id_column, 6).alias("word")


def bitmap_mask_agg(id_column: str) -> Column:
    """Aggregate the ids of a bitmap word into a ``mask`` with one bit set per distinct id."""
    return expr(f"bit_or(shiftleft(1L, int({id_column} & 63)))").alias("mask")


def count_ids_and_sum(
    df: DataFrame,
    keys: Sequence[Column | str],
    id_columns: Mapping[str, str],
    measures: Mapping[str, Column] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Group by ``keys``, counting the distinct values of each of ``id_columns`` and summing each of ``measures``.

    Both map output column names to their inputs. ``count(DISTINCT)`` would shuffle one row per group and
    id. Here each task first packs up to 64 consecutive ids into one row, which reduces the shuffle most
    for sequentially assigned ids. Large groups are distributed across partitions by bitmap word.

    Set ``stored`` for materialized input. It is then scanned once per id column and once for the measures,
    so that bitmap rows carry no sums through the shuffle.
    """
    measures = measures or {}
    if stored:
        partials = compute_partial_aggregates(df, keys, id_columns, measures)
        return partials.groupBy(partials.columns[: len(keys)]).agg(
            *(F.sum(name).alias(name) for name in (*id_columns, *measures))
        )
    # Explode each row once per id column. Only the first copy is summed, and the filter skips work on the others.
    measure_columns = (measure.alias(name) for name, measure in measures.items())
    projected = df.select(
        *keys, *measure_columns, array(*id_columns.values()).alias("ids")
    )
    exploded = projected.selectExpr("*", "posexplode(ids) AS (copy, id)")
    group_columns = exploded.columns[: len(keys)]
    totals = [
        expr(f"sum({name}) FILTER (WHERE copy = 0 AND {name} IS NOT NULL) AS {name}")
        for name in measures
    ]
    bitmap_words = exploded.groupBy(
        *group_columns, "copy", bitmap_word_index("id")
    ).agg(bitmap_mask_agg("id"), *totals)
    counts = (
        expr(
            f"coalesce(sum(bit_count(mask)) FILTER (WHERE copy = {position}), 0) AS {name}"
        )
        for position, name in enumerate(id_columns)
    )
    return bitmap_words.groupBy(*group_columns).agg(*counts, *totals)


def compute_partial_aggregates(
    stored: DataFrame,
    keys: Sequence[Column | str],
    id_columns: Mapping[str, str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return partial aggregates that give :func:`count_ids_and_sum` when summed per group."""
    measure_rows = stored.select(
        *keys, *(measure.alias(name) for name, measure in measures.items())
    )
    counts = (
        _count_ids_per_run(stored, keys, column, name)
        for name, column in id_columns.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (*counts, measure_rows),
    )


def _count_ids_per_run(
    df: DataFrame, keys: Sequence[Column | str], id_column: str, output_column: str
) -> DataFrame:
    offsets = range(1 << _WORD_RUN_BITS)
    word_offset = f"(shiftright({id_column}, 6) & {offsets[-1]})"
    bit_mask = f"shiftleft(1L, int({id_column} & 63))"
    count_sql = " + ".join(
        f"bit_count(bit_or(if({word_offset} = {offset}, {bit_mask}, 0)))"
        for offset in offsets
    )
    grouped = df.groupBy(*keys, shiftright(id_column, 6 + _WORD_RUN_BITS).alias("run"))
    return grouped.agg(expr(count_sql).alias(output_column)).drop("run")
