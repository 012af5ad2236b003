"""Change tracking between consecutive product catalogue snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat_ws,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tillhouse.models import silver
from tillhouse.operators.history import build_scd2_versions
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.stages import materialize_and_measure
from tillhouse.sources.tables import VersionedTable

PRICE_HISTORY_SCHEMA = (
    "product_id bigint, version_no bigint, price double, category string, "
    "valid_from date, valid_to date, is_current boolean"
)

_TRACKED_COLUMNS = ("price", "category")


def daily_catalogues(products_df: DataFrame) -> DataFrame:
    """Return one staged row per run date and product, from bronze product rows with a ``run_date``."""
    return silver.stg_products(products_df, per=["run_date"]).drop("loaded_at")


class PriceHistory:
    """SCD Type 2 history of each product's price and category."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, PRICE_HISTORY_SCHEMA, dense=True)

    def apply(self, snapshots_df: DataFrame) -> None:
        """Merge the next snapshot or snapshots from :func:`daily_catalogues` into the history.

        Each stored version is treated as a snapshot row on its ``valid_from`` date, and a new version starts
        whenever a row differs from the previous one. Reapplying a run date is therefore a no-op.
        """
        stored_df = self.table.read().selectExpr(
            "product_id", "valid_from", *_TRACKED_COLUMNS, "true AS is_stored"
        )
        new_df = snapshots_df.selectExpr(
            "product_id",
            "run_date AS valid_from",
            *_TRACKED_COLUMNS,
            "false AS is_stored",
        )
        combined_df = stored_df.union(new_df).repartition("product_id")
        deduped_df = first_per_key(
            combined_df, ["product_id", "valid_from"], ["is_stored"]
        )
        self.table.replace(
            build_scd2_versions(deduped_df, "product_id", _TRACKED_COLUMNS)
        )


def catalogue_changes(snapshots_df: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between consecutive :func:`daily_catalogues` snapshots."""
    snapshots_df, metrics = materialize_and_measure(
        snapshots_df, run_dates=collect_set("run_date")
    )
    run_dates = sorted(metrics["run_dates"])
    prev_dates, next_dates = (
        lit(dates).cast("array<date>") for dates in (run_dates[:-1], run_dates[1:])
    )
    attrs = struct(*silver.PRODUCT_ATTRIBUTES)
    old_df = snapshots_df.filter(array_contains(prev_dates, col("run_date"))).select(
        map_from_arrays(prev_dates, next_dates)[col("run_date")].alias("run_date"),
        "product_id",
        attrs.alias("old"),
    )
    new_df = snapshots_df.filter(array_contains(next_dates, col("run_date"))).select(
        "run_date", "product_id", attrs.alias("new")
    )
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    changed_fields = [
        when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name)
        for name in sorted(silver.PRODUCT_ATTRIBUTES)
    ]
    return (
        old_df.join(new_df, ["run_date", "product_id"], "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            "run_date",
            "product_id",
            change_kind.alias("change_kind"),
            when(change_kind == "changed", concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            col("old.price").alias("old_price"),
            col("new.price").alias("new_price"),
        )
    )
