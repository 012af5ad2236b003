"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import configure_session, settings


class StreamJob(ABC):
    """Base class for streaming order messages into tables. Tables and checkpoints are stored under ``output_dir``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = configure_session(spark)
        self.folder = output_dir.rstrip("/")

    @abstractmethod
    def prepare(self, messages_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Aggregations emit the rows updated by each micro-batch."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a transformed micro-batch. Must be idempotent, because the last batch is replayed after a crash."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(
        self, messages_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. See :func:`start_stream` for ``trigger_interval``."""
        writer = (
            self.prepare(messages_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_adaptively)
        )
        return start_stream(writer, f"{self.folder}/progress", trigger_interval)

    def catch_up(self, messages_df: DataFrame) -> DataFrame:
        """Process all available messages, stop, and return the result."""
        self.start(messages_df).awaitTermination()
        return self.result()

    def _store_adaptively(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch with AQE enabled to handle skewed keys, since Spark disables it for stateful streams."""
        with settings(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self.store(batch_df, batch_id)


def start_stream(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval`` (e.g. "1 minute"), or with ``availableNow`` if omitted."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears, no matter how late duplicates arrive.

    ``dropDuplicates`` would shuffle every copy of a heavily duplicated event to one task, whereas partial
    aggregation combines the copies before the shuffle. The batch timestamp is checkpointed, so a replayed
    batch produces the same rows.
    """
    aggregated_df = (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"), *aggregates)
    )
    return aggregated_df.filter("is_new").drop("is_new")
