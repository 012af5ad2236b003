"""Silver customer and product tables, maintained by upserting each run date's records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc_nulls_last, lit, xxhash64

from tillhouse.operators.id_sets import IdSet
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.stages import materialize, materialize_and_measure
from tillhouse.sources.tables import COMPACT_PARQUET_OPTIONS, VersionedTable

# The hashes of this many keys take about 200 MB as a broadcast table.
MAX_BROADCAST_KEYS = 5_000_000


class UpsertedTable:
    """A table with one staged row per key. Upserts replace entire rows and never delete.

    For each key, the first row ordered by ``precedence`` is kept, and ties go to the incoming row.
    ``date_column`` records the run date that supplied each row.
    """

    def __init__(
        self,
        table: VersionedTable,
        key: str,
        date_column: str,
        precedence: Sequence[Column] = (),
    ) -> None:
        self.table = table
        self._key = key
        self._date_column = date_column
        self._precedence = precedence

    def start(self, staged: DataFrame) -> None:
        """Initialize the table with the staged rows and a null run date."""
        self.table.replace(self._dated(staged, None))

    def merge(self, staged: DataFrame, run_date: date) -> DataFrame:
        """Upsert one run date's staged rows and return a materialized copy of them.

        If the key hashes are small enough to broadcast, only incoming and matching existing rows are shuffled.
        """
        existing = self.table.read().withColumn("is_stored", lit(True))
        incoming = self._dated(staged, run_date).withColumn("is_stored", lit(False))
        incoming, metrics = materialize_and_measure(incoming, rows=count("*"))
        key_hashes = incoming.select(xxhash64(self._key).alias("key_hash"))
        if metrics["rows"] <= MAX_BROADCAST_KEYS:
            key_hashes = broadcast(key_hashes)
        join_condition = xxhash64(self._key) == col("key_hash")
        matched, unmatched = (
            existing.join(key_hashes, join_condition, how)
            for how in ("left_semi", "left_anti")
        )
        deduplicated = first_per_key(
            matched.unionByName(incoming), [self._key], [*self._precedence, "is_stored"]
        )
        self.table.replace(unmatched.unionByName(deduplicated).drop("is_stored"))
        return incoming.drop("is_stored")

    def _dated(self, staged: DataFrame, run_date: date | None) -> DataFrame:
        return staged.drop("loaded_at").withColumn(
            self._date_column, lit(run_date).cast("date")
        )


class LatestRowTable(UpsertedTable):
    """An :class:`UpsertedTable` with an integer key, where incoming rows always overwrite existing ones."""

    def __init__(self, table: VersionedTable, key: str, date_column: str) -> None:
        super().__init__(table, key, date_column)

    def merge(self, staged: DataFrame, run_date: date) -> DataFrame:
        """Upsert one run date's staged rows and return a materialized copy. Existing rows are not shuffled."""
        incoming = first_per_key(
            self._dated(staged, run_date), [self._key], [self._key]
        )
        incoming = materialize(incoming, **COMPACT_PARQUET_OPTIONS)
        unmatched = IdSet.of(incoming, self._key).outside(self.table.read(), self._key)
        self.table.replace(unmatched.unionByName(incoming))
        return incoming


def current_customers(spark: SparkSession, path: str) -> UpsertedTable:
    """Return the table of each customer's latest profile. Profiles with an older registration time are ignored."""
    newest_first = [desc_nulls_last("registered_at")]
    return UpsertedTable(
        VersionedTable(spark, path, dense=True),
        "customer_id",
        "source_run_date",
        newest_first,
    )


def current_products(spark: SparkSession, path: str) -> UpsertedTable:
    """Return the table of each product's latest record. Products missing from a catalogue are retained."""
    return LatestRowTable(
        VersionedTable(spark, path, dense=True), "product_id", "last_seen_date"
    )
