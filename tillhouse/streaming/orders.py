"""Streaming jobs that deduplicate order events and track the latest state of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from tillhouse.operators.ranking import first_per_key
from tillhouse.schemas import EVENT_FIELDS, ORDER_EVENTS_SCHEMA
from tillhouse.sources.tables import AppendOnlyTable, MergingTable, VersionedTable
from tillhouse.streaming.jobs import StreamJob, deduplicate_stream
from tillhouse.streaming.messages import parse_valid_messages


class EventDeduplication(StreamJob):
    """Stores each order event once, dropping duplicates from broker redeliveries and producer retries."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._events = AppendOnlyTable(
            spark, f"{self.folder}/events", ORDER_EVENTS_SCHEMA
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return deduplicate_stream(parse_valid_messages(messages), EVENT_FIELDS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._events.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self._events.read()


class OrderStatus(StreamJob):
    """Upserts the latest event per order by event time, so a late event cannot overwrite newer state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{ORDER_EVENTS_SCHEMA}, message_id bigint, publish_time timestamp"
        self._orders = MergingTable(
            VersionedTable(spark, f"{self.folder}/orders", schema),
            _get_latest_per_order,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_valid_messages(messages)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._orders.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._orders.read().select(*EVENT_FIELDS, "message_id")


def _get_latest_per_order(events: DataFrame) -> DataFrame:
    newest_first = [
        desc_nulls_last(column)
        for column in ("event_time", "publish_time", "message_id")
    ]
    return first_per_key(events, ["order_id"], newest_first)
