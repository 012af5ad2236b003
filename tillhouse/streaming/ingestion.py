"""Streaming ingestion of order messages and landing zone order files into the bronze layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ingest.bronze import ORDER_HISTORY_SCHEMA, parse_records
from tillhouse.ingest.entities import ORDERS
from tillhouse.operators.stages import cached
from tillhouse.schemas import EVENT_FIELDS, ORDER_MESSAGES, STREAMING_ORDERS
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import AppendOnlyTable, DatePartitioning
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.jobs import StreamJob, start_stream
from tillhouse.streaming.messages import parse_messages

log = logging.getLogger(__name__)

ORDERS_TABLE = "streaming_orders"
DEAD_LETTERS_TABLE = "order_dead_letters"

_SCHEMAS = {
    ORDERS_TABLE: STREAMING_ORDERS,
    DEAD_LETTERS_TABLE: f"{ORDER_MESSAGES}, reason string, ingested_at timestamp",
}

# The batch timestamp is checkpointed, so a batch replayed after midnight still goes to its original partition.
_DAILY_PARTITIONING = DatePartitioning("ingested_on", "to_date(ingested_at)")


class OrderIngestion(StreamJob):
    """Appends valid messages to the bronze streaming orders table and rejected ones to a dead-letter table.

    Both tables are created if missing and partitioned by ingestion date. Each tracks its committed
    batches, so a crash between the two writes causes neither data loss nor duplicates.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.bronze.folder("order_stream"))
        self._bronze = warehouse.bronze
        self._tables = {
            name: AppendOnlyTable(
                self.spark, f"{self.folder}/{name}", schema, _DAILY_PARTITIONING
            )
            for name, schema in _SCHEMAS.items()
        }
        for name, table in self._tables.items():
            self._bronze.create_if_missing(name, table.path, table.schema)

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        parsed_df = parse_messages(messages_df).withColumn(
            "ingested_at", current_timestamp()
        )
        return parsed_df.withColumn(
            "data", when(col("reason").isNotNull(), col("data"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            rejected_df = batch_df.filter("reason IS NOT NULL").drop(*EVENT_FIELDS)
            valid_count = self.append_events(
                batch_df.filter("reason IS NULL"), batch_id
            )
            rejected_count = self._append(
                DEAD_LETTERS_TABLE, rejected_df.hint("rebalance"), batch_id
            )
        log.info(
            "Batch %d: stored %d orders, quarantined %d messages",
            batch_id,
            valid_count,
            rejected_count,
        )

    def result(self) -> DataFrame:
        return self._bronze.table(ORDERS_TABLE)

    def result_by_day(self) -> DataFrame:
        """Return :meth:`result` with the ``ingested_on`` partition column, enabling partition pruning."""
        return self._tables[ORDERS_TABLE].read_by_day()

    def dead_letters(self) -> DataFrame:
        """Return rejected messages with their raw payload, rejection reason and ingestion timestamp."""
        return self._bronze.table(DEAD_LETTERS_TABLE)

    def follow_dead_letters(self) -> DataFrame:
        """Read :meth:`dead_letters` as a stream."""
        return self._tables[DEAD_LETTERS_TABLE].follow()

    def append_events(self, events_df: DataFrame, batch_id: int) -> int:
        """Idempotently append the active query's batch of events with ``ingested_at``, and return its row count."""
        return self._append(
            ORDERS_TABLE, events_df.select(*EVENT_FIELDS, "ingested_at"), batch_id
        )

    def _append(self, table_name: str, df: DataFrame, batch_id: int) -> int:
        row_count = self._tables[table_name].append(df, batch_id)
        self.spark.catalog.refreshTable(self._bronze.qualified(table_name))
        return row_count


class LandedOrderStream:
    """Ingests each order file from the landing zone into a bronze history table exactly once, as it arrives."""

    def __init__(self, landing_zone: LandingZone, output_dir: str) -> None:
        self._zone = landing_zone
        self._table_path = f"{output_dir}/orders"
        self._progress_path = f"{output_dir}/progress"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the job. See :func:`tillhouse.streaming.jobs.start_stream` for ``trigger_interval``."""
        orders_df = parse_records(self._zone.stream(ORDERS.name), ORDERS)
        writer = (
            orders_df.writeStream.format("parquet")
            .option("path", self._table_path)
            .partitionBy("run_date")
        )
        return start_stream(writer, self._progress_path, trigger_interval)

    def result(self) -> DataFrame:
        """Return the orders ingested so far, each with the run date of its source directory."""
        orders_df = self._zone.spark.read.schema(ORDER_HISTORY_SCHEMA).parquet(
            self._table_path
        )
        return orders_df.selectExpr("run_date", "* EXCEPT (run_date)")
