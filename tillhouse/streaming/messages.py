"""Order message sources and the parser shared by all streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from tillhouse.functions import json_values, scalars
from tillhouse.functions.sql_text import literal
from tillhouse.operators.stages import with_pushdown_barrier, choose_scan_partitions
from tillhouse.schemas import EVENT_FIELDS, ORDER_MESSAGES
from tillhouse.session import batch_bytes, configure_session
from tillhouse.sources import files

# A Kafka message ID packs the partition into the low bits and the offset into the high bits.
_PARTITION_BITS = 16

_DECIMAL_COMMA_PATTERN = literal(r"\A(-?\d+),(\d\d)\z")

_TEXT_FIELDS = ("order_id", "customer_id", "product_id", "status")

_REJECTION_REASON = """
    CASE WHEN text IS NULL THEN 'bad_encoding'
         WHEN body IS NULL THEN 'not_json_object'
         WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR body.amount IS NULL
             THEN 'missing_field'
         WHEN amount IS NULL THEN 'bad_amount'
         WHEN event_time IS NULL AND body.event_time IS NOT NULL THEN 'bad_event_time'
    END
"""


def read_messages(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read messages as a stream from a single Parquet file or a directory of incoming Parquet files."""
    reader = configure_session(spark).readStream.schema(ORDER_MESSAGES)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", batch_bytes(spark))
    if not files.is_file(spark, path):
        return reader.parquet(path)
    # The streaming file source rejects a single file path, so use a glob that matches only that file.
    parent_dir, _, file_name = path.rpartition("/")
    messages = reader.parquet(f"{parent_dir}/{{{file_name}}}")
    num_partitions = choose_scan_partitions(
        spark.read.schema(ORDER_MESSAGES).parquet(path)
    )
    return messages.repartition(num_partitions) if num_partitions else messages


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the order message schema."""
    message_id = shiftleft("offset", _PARTITION_BITS) + col("partition")
    return records.select(
        message_id.alias("message_id"),
        col("timestamp").alias("publish_time"),
        col("value").alias("data"),
    )


def parse_messages(messages: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Add the six typed order event columns and a rejection ``reason``, which is null for valid messages.

    A valid payload is a single UTF-8 JSON object with three IDs (strings or numbers), a finite amount and
    an optional ISO 8601 event time. String values are preserved as sent. Malformed messages never raise an
    error. With ``decimal_comma``, amounts may also use a decimal comma followed by exactly two digits.
    """
    amount_sql = (
        f"regexp_replace(body.amount, {_DECIMAL_COMMA_PATTERN}, '$1.$2')"
        if decimal_comma
        else "body.amount"
    )
    body_sql = json_values.parse_strict(
        "text", json_values.string_struct_type(EVENT_FIELDS)
    )
    parsed = (
        messages.selectExpr("*", "try_validate_utf8(string(data)) AS text")
        .selectExpr("*", f"{body_sql} AS body")
        .selectExpr(
            "*",
            *(
                f"{json_values.JsonField('text', 'body', key).string_or_number()} AS {key}"
                for key in _TEXT_FIELDS
            ),
            f"{scalars.parse_finite_double(amount_sql)} AS amount",
            f"{scalars.parse_iso_timestamp('body.event_time')} AS event_time",
        )
    )
    return with_pushdown_barrier(
        parsed.selectExpr(
            *messages.columns, *EVENT_FIELDS, f"{_REJECTION_REASON} AS reason"
        )
    )


def parse_valid_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and return the valid ones without their raw payload."""
    return parse_messages(messages).filter("reason IS NULL").drop("data", "reason")
