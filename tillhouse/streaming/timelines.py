"""Streaming jobs whose results can be revised by late events: pending order resolution and sessionization.

Each batch looks up only its own keys in the state store and appends new rows, without reading any stored table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, lag, when

from tillhouse.functions.dates import window_start
from tillhouse.functions.text import normalize_code
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import EVENT_FIELDS
from tillhouse.sources.tables import DatePartitioning, VersionedTable
from tillhouse.streaming.jobs import StreamJob, deduplicate_stream
from tillhouse.streaming.messages import parse_valid_messages

RESOLUTION_WINDOW = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)

_MATCH_SCHEMA = "order_id string, pending_time timestamp, answer_status string, answer_time timestamp"
_SUMMARY_SCHEMA = "customer_id string, order_id string, slot timestamp, first_time timestamp, last_time timestamp, n bigint"


def match_resolutions(events: DataFrame) -> DataFrame:
    """Join each distinct pending event to itself and to its order's resolutions within the next hour.

    The self-match has the status ``unanswered``. It allows an inner stream-stream join, which needs no watermark.
    The hour bucket is part of the join key to avoid a full self-join for orders with a long history.
    """
    bucket = window_start("event_time", RESOLUTION_WINDOW)
    is_resolution = col("status") != "pending"
    pending = events.filter(~is_resolution).select(
        "order_id", col("event_time").alias("pending_time"), bucket.alias("slot")
    )
    join_buckets = when(
        is_resolution, array(bucket, bucket - RESOLUTION_WINDOW)
    ).otherwise(array(bucket))
    candidates = events.select(
        col("order_id").alias("answered_order"),
        "status",
        "event_time",
        explode(join_buckets).alias("answered_slot"),
    )
    max_event_time = when(
        is_resolution, col("pending_time") + RESOLUTION_WINDOW
    ).otherwise(col("pending_time"))
    join_conditions = [
        col("order_id") == col("answered_order"),
        col("slot") == col("answered_slot"),
        col("event_time").between(col("pending_time"), max_event_time),
    ]
    return pending.join(candidates, join_conditions).select(
        "order_id",
        "pending_time",
        when(is_resolution, col("status"))
        .otherwise("unanswered")
        .alias("answer_status"),
        when(is_resolution, col("event_time")).alias("answer_time"),
    )


def summarize_half_hours(events: DataFrame) -> DataFrame:
    """Return the first and last event time and the event count per customer, order and 30-minute bucket.

    Expects deduplicated events with non-null event times.
    """
    return events.groupBy(
        "customer_id", "order_id", window_start("event_time", SESSION_GAP).alias("slot")
    ).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count("*").alias("n"),
    )


def sessionize(summaries: DataFrame) -> DataFrame:
    """Merge :func:`summarize_half_hours` output into sessions that end after more than 30 minutes of inactivity.

    Events in the same 30-minute bucket always share a session. Session boundaries are therefore computed from
    one row per customer and bucket, so no task has to sort all events of a high-volume customer.
    """
    buckets = summaries.groupBy("customer_id", "slot").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_session = (
        col("first_time") <= lag("last_time").over(customer_window) + SESSION_GAP
    )
    session_starts = buckets.withColumn(
        "start", when(is_same_session, None).otherwise(col("first_time"))
    ).select(
        "customer_id",
        "slot",
        F.max("start").over(customer_window).alias("session_start"),
    )
    return (
        lookup_join(summaries, session_starts, ["customer_id", "slot"])
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("last_time").alias("session_end"),
            F.sum("n").alias("event_count"),
            count_distinct("order_id").alias("order_count"),
        )
    )


class PendingResolution(StreamJob):
    """Matches pending orders with their confirmation or cancellation, regardless of arrival order."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        daily_partitioning = DatePartitioning("day", "to_date(pending_time)")
        self._matches = VersionedTable(
            spark, f"{folder}/matches", _MATCH_SCHEMA, daily_partitioning
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return match_resolutions(
            parse_valid_messages(messages)
            .selectExpr(
                "order_id", f"{normalize_code('status')} AS status", "event_time"
            )
            .filter(
                "event_time IS NOT NULL AND status IN ('pending', 'confirmed', 'cancelled')"
            )
            .dropDuplicates()
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._matches.append(batch, batch_id)
        self._matches.compact()

    def result(self) -> DataFrame:
        matches = self._matches.read()
        resolved = matches.filter("answer_time IS NOT NULL")
        pending = matches.filter("answer_time IS NULL")
        return resolved.unionByName(
            pending.join(resolved, ["order_id", "pending_time"], "left_anti")
        )


class CustomerSessions(StreamJob):
    """Maintains shopping sessions per customer. A late event can extend a session or merge two sessions.

    Stores 30-minute summaries and sessionizes them on read, so a long-running session is never rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        daily_partitioning = DatePartitioning("day", "to_date(slot)")
        self._summaries = VersionedTable(
            spark, f"{folder}/half_hours", _SUMMARY_SCHEMA, daily_partitioning
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return deduplicate_stream(
            parse_valid_messages(messages).filter("event_time IS NOT NULL"),
            EVENT_FIELDS,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._summaries.append(summarize_half_hours(batch), batch_id)
        self._summaries.compact()

    def result(self) -> DataFrame:
        return sessionize(self._summaries.read())
