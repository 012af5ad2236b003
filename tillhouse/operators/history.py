"""Build slowly changing dimension (SCD Type 2) history from dated snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, lead, row_number, struct


def build_scd2_versions(
    snapshots: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse a key's consecutive snapshots with equal ``attributes`` into one version, using null-safe equality.

    ``snapshots`` must have at most one row per key and ``valid_from`` date, so the work per key is bounded
    by the number of days. ``valid_to`` is exclusive.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    values = struct(*attributes)
    valid_to = lead("valid_from").over(window)
    return (
        snapshots.withColumn(
            "is_unchanged", lag(values).over(window).eqNullSafe(values)
        )
        .filter("NOT is_unchanged")
        .select(
            key,
            row_number().over(window).cast("long").alias("version_no"),
            *attributes,
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
