"""Merge new, late-arriving and amended orders into tables partitioned by month."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tillhouse.functions import money
from tillhouse.functions.dates import month_start
from tillhouse.ingest.extract import LINEAGE_COLUMNS
from tillhouse.models import gold, silver
from tillhouse.operators.id_sets import IdSet
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.stages import materialize, get_shuffle_partitions
from tillhouse.sources.tables import (
    COMPACT_PARQUET_OPTIONS,
    DatePartitioning,
    Partition,
    VersionedTable,
)

BY_ORDER_MONTH = DatePartitioning("month", "trunc(order_date, 'month')")


def order_changes(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest record for each order, staged and materialized for reuse.

    ``records`` are bronze orders with lineage columns. Pass ``per=["run_date"]`` to deduplicate within each date.
    """
    staged = silver.stg_orders(records, carry=LINEAGE_COLUMNS)
    latest = first_per_key(
        staged, [*per, "order_id"], [desc(column) for column in LINEAGE_COLUMNS]
    )
    return materialize(latest, **COMPACT_PARQUET_OPTIONS)


def restatements(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the change in monthly net revenue from applying :func:`order_changes` to the staged ``orders``.

    An amended order subtracts ``replaced_net`` from its old month and adds ``amended_net`` to its new month.
    ``new_net`` comes from previously unseen orders. Only the changed orders are parsed.
    """
    replaced = materialize(
        _get_replaced_rows(orders, changes).withColumn("effect", lit("replaced"))
    )
    amended_ids = replaced.select("order_id", lit("amended").alias("effect")).distinct()
    incoming = lookup_join(
        changes.select(*orders.columns), amended_ids, "order_id"
    ).fillna({"effect": "new"})
    lines = silver.order_lines(
        replaced.unionByName(incoming).repartition(get_shuffle_partitions(orders)),
        carry=["effect"],
    )
    net_column = "discounted_line_total"
    effects = {
        f"{effect}_net": f"if(effect = '{effect}', {net_column}, NULL)"
        for effect in ("new", "amended", "replaced")
    }
    effects["net_change"] = f"if(effect = 'replaced', -{net_column}, {net_column})"
    return lines.groupBy(month_start()).agg(
        *(money.total_or_zero(expr).alias(name) for name, expr in effects.items())
    )


def in_months(column: str, months: Collection[Partition]) -> Column:
    """Build a predicate for dates in ``months``, where None matches null dates. Supports file skipping."""
    ranges = (
        f"{column} >= DATE '{month}' AND {column} <= last_day(DATE '{month}')"
        for month in months
        if month
    )
    in_range = F.expr(" OR ".join(ranges) or "false")
    return (
        col(column).isNull() | in_range
        if None in months
        else col(column).isNotNull() & in_range
    )


class OrderTable:
    """A merge-on-read order table: a base table partitioned by month, plus a small table of recent upserts.

    A day's amendments are spread across all months, so rewriting every affected partition would cost as much
    as a full rebuild. An upsert rewrites only the recent table, which overrides the monthly table on read.
    It is compacted into the monthly table once it exceeds ``max_recent_share`` of that table's size.
    With ``gather=False``, rows are not repartitioned by month, so each task writes its own file per month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_recent_share: float = 0.25,
        gather: bool = True,
    ) -> None:
        by_month = replace(BY_ORDER_MONTH, gather=gather)
        self.monthly = VersionedTable(
            spark, f"{path}/monthly", partitioning=by_month, dense=True
        )
        self._recent = VersionedTable(spark, f"{path}/recent", dense=True)
        self._recent_ids: tuple[dict[Partition, list[str]], IdSet] | None = None
        self._max_recent_share = max_recent_share

    def start(self, df: DataFrame) -> None:
        """Initialize the table with ``df``."""
        self._recent.clear()
        self.monthly.replace(df)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        if self._recent.is_empty():
            return self.monthly.read()
        recent = self._recent.read()
        folders = self._recent.folders()
        if self._recent_ids is None or self._recent_ids[0] != folders:
            self._recent_ids = folders, IdSet.of(recent, "order_id")
        return (
            self._recent_ids[1]
            .outside(self.monthly.read(), "order_id")
            .unionByName(recent)
        )

    def upsert(self, df: DataFrame, order_ids: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all existing rows of its orders. Pass ``order_ids`` if they are cheaper to read."""
        if not self._recent.is_empty():
            df = df.unionByName(
                _exclude_changed_orders(
                    self._recent.read(), df if order_ids is None else order_ids
                )
            )
        self._recent.replace(df)
        if (
            self._recent.size_in_bytes()
            > self._max_recent_share * self.monthly.size_in_bytes()
        ):
            self.fold()

    def fold(self) -> None:
        """Compact the recent orders into the affected monthly partitions. Reads stay correct if interrupted."""
        if self._recent.is_empty():
            return
        recent = self._recent.read()
        months = _get_affected_months(self.monthly.read(), recent)
        self.monthly.replace_partitions(
            recent,
            months,
            kept=_exclude_changed_orders(self.monthly.read(months), recent),
        )
        self._recent.clear()


class OrderFactTable(OrderTable):
    """The order fact table. A merge recomputes only the changed orders."""

    def merge(self, changes: DataFrame, customers: DataFrame) -> None:
        """Upsert the fact rows for :func:`order_changes`, replacing all existing rows of those orders."""
        self.upsert(
            gold.fct_orders(changes, silver.order_lines(changes), customers),
            order_ids=changes,
        )


class OrderLineTable:
    """The priced lines of the current orders. A merge parses only the changed orders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = OrderTable(spark, path, gather=False)

    def start(self, orders: DataFrame) -> None:
        """Initialize the table with the lines of the staged ``orders``."""
        self._rows.start(silver.order_lines(orders).withColumn("is_line", lit(True)))

    def merge(self, changes: DataFrame) -> None:
        """Upsert the lines for :func:`order_changes`. A tombstone clears the old lines of a now-empty order."""
        lines = silver.order_lines(changes).withColumn("is_line", lit(True))
        tombstones = changes.select(
            "order_id", "order_date", lit(False).alias("is_line")
        )
        self._rows.upsert(
            lines.unionByName(tombstones, allowMissingColumns=True), order_ids=changes
        )

    def read(self) -> DataFrame:
        """Return the current order lines."""
        return self._rows.read().filter("is_line").drop("is_line")


class RevenueMartTable:
    """The revenue-by-category mart. A refresh recomputes only the months affected by changed orders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, partitioning=DatePartitioning("month_start")
        )

    def refresh(
        self, orders: DataFrame, changes: DataFrame, products: DataFrame
    ) -> set[Partition]:
        """Apply :func:`order_changes` to the mart built from the staged ``orders``, and return the affected months.

        Distinct counts and shares are not additive, so each affected month is recomputed from its orders.
        Orders in other months are never parsed.
        """
        months = _get_affected_months(orders, changes)
        unchanged_lines = silver.order_lines(
            _exclude_changed_orders(
                orders.filter(in_months("order_date", months)), changes
            )
        )
        items = silver.int_order_items(
            unchanged_lines.union(silver.order_lines(changes)), products
        )
        self.table.replace_partitions(gold.mart_revenue_by_category(items), months)
        return months


def _get_replaced_rows(orders: DataFrame, changes: DataFrame) -> DataFrame:
    return IdSet.of(changes, "order_id").within(orders, "order_id")


def _exclude_changed_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    return IdSet.of(changes, "order_id").outside(orders, "order_id")


def _get_affected_months(orders: DataFrame, changes: DataFrame) -> set[Partition]:
    """Return the month partitions of the changes and of the rows they replace."""
    dates = (
        _get_replaced_rows(orders, changes)
        .select("order_date")
        .union(changes.select("order_date"))
    )
    return BY_ORDER_MONTH.partitions_of(dates)
