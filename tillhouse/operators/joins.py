"""Joins that tolerate key skew on the left side."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    last,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.operators.stages import cached, get_shuffle_partitions


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` with a ``dimension`` that has few rows per key, using null-safe equality.

    No broadcast hint is applied. Adaptive query execution broadcasts the dimension if it is small at runtime,
    and otherwise splits skewed partitions across tasks. Skew handling requires both sides to come directly
    from a shuffle, which a dimension just aggregated by the join key would normally skip. Spark hashes
    null-safe join keys differently, so this join always plans its own shuffle on both sides.
    """
    renames = {key: f"looked_up_{key}" for key in ([on] if isinstance(on, str) else on)}
    join_conditions = [
        col(key).eqNullSafe(col(renamed)) for key, renamed in renames.items()
    ]
    return facts.join(dimension.withColumnsRenamed(renames), join_conditions, how).drop(
        *renames.values()
    )


def shuffle_lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`lookup_join` as a shuffle hash join, so neither side is collected on the driver for a broadcast.

    Spark estimates the size of stored data from its compressed files, even after an explode. It could
    otherwise broadcast tens of millions of rows generated from a few megabytes.
    """
    return lookup_join(facts, dimension.hint("shuffle_hash"), on, how)


@contextmanager
def repeated_lookup(
    facts: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins materialized ``facts`` with each iteration's values, which have one row per key.

    The facts are partitioned by ``keys`` once and cached, so only the values are shuffled. Keys with more rows
    than the average partition are salted across several partitions. There are fewer such keys than partitions.
    """
    num_partitions = get_shuffle_partitions(facts)
    avg_rows = facts.count() / num_partitions
    key_hash = xxhash64(*keys)
    hot_keys = facts.groupBy(key_hash).count().filter(col("count") > avg_rows).collect()
    salt_counts = create_map(
        *(
            lit(value)
            for hashed, count in hot_keys
            for value in (hashed, ceil(4 * count / avg_rows))
        )
    )
    num_salts = coalesce(salt_counts[key_hash], lit(1))
    if hot_keys:
        facts, keys = facts.withColumn(
            "salt", pmod(xxhash64(*facts.columns), num_salts)
        ), [*keys, "salt"]

    with cached(facts.repartition(num_partitions, *keys)) as partitioned_facts:

        def join_values(values: DataFrame) -> DataFrame:
            if hot_keys:
                values = values.withColumn(
                    "salt", explode(sequence(lit(0), num_salts - 1))
                )
            return partitioned_facts.join(values.hint("shuffle_hash"), list(keys)).drop(
                "salt"
            )

        yield join_values


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_date_col: str,
    version_date_col: str,
) -> DataFrame:
    """Join each fact to its key's latest version on or before the fact date. Unmatched facts get nulls.

    ``versions`` must have at most one row per key and date. Versions are resolved once per distinct key and
    fact date, so the work per key is bounded by the number of days rather than the number of facts.
    """
    payload = [column for column in versions.columns if column != key]
    version_rows = versions.select(
        key, col(version_date_col).alias(fact_date_col), struct(*payload).alias("offer")
    )
    lookup_keys = facts.select(key, fact_date_col).dropna().distinct()
    forward_fill_window = (
        Window.partitionBy(key)
        .orderBy(fact_date_col, col("offer").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_versions = (
        version_rows.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("answer", last("offer", ignorenulls=True).over(forward_fill_window))
        .filter(col("offer").isNull() & col("answer").isNotNull())
        .select(key, fact_date_col, "answer.*")
    )
    return lookup_join(facts, matched_versions, [key, fact_date_col])
