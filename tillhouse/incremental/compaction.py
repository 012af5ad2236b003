"""Compaction of the append-only stream table into large files partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, to_date

from tillhouse.schemas import EVENT_FIELDS
from tillhouse.sources.tables import DatePartitioning, VersionedTable


def compact_stream_orders(stream_orders_df: DataFrame, path: str) -> VersionedTable:
    """Overwrite the table at ``path`` with deduplicated events, partitioned by ``event_date``, and return it.

    Each event keeps its earliest ingestion time and its occurrence count. Events with a null ``event_time``
    are partitioned by ingestion date. Small partitions are written as a single file, and large ones are split
    across several tasks.
    """
    table = VersionedTable(
        stream_orders_df.sparkSession, path, partitioning=DatePartitioning("event_date")
    )
    table.replace(
        stream_orders_df.groupBy(*EVENT_FIELDS)
        .agg(F.min("ingested_at").alias("ingested_at"), count("*").alias("copies"))
        .withColumn("event_date", to_date(coalesce("event_time", "ingested_at")))
    )
    return table
