"""Repair dead-letter messages without imputing values and append them to the bronze stream table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    call_function,
    col,
    count,
    current_timestamp,
    floor,
    isnotnull,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    substring,
    try_validate_utf8,
    when,
)

from tillhouse.functions import json_values
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import cached, with_pushdown_barrier
from tillhouse.schemas import EVENT_FIELDS, ORDER_EVENTS_SCHEMA
from tillhouse.sources.tables import AppendOnlyTable
from tillhouse.streaming.ingestion import OrderIngestion
from tillhouse.streaming.jobs import StreamJob, deduplicate_stream
from tillhouse.streaming.messages import parse_messages

_JSON_WHITESPACE = " \t\r\n"


def repair_messages(messages: DataFrame) -> DataFrame:
    """Apply these repairs in order and return the ``message_id`` and event fields of each valid result:

    1. Unwrap an array that contains a single object.
    2. Strip text after an object if it duplicates the object or contains no opening brace or double quote.
    3. Parse an amount with exactly two digits after a comma, such as ``"12,50"``, as a decimal.
    4. Set an unparseable event time to null.
    """
    payloads = messages.select(
        "message_id",
        _trim_json_whitespace(try_validate_utf8(col("data").cast("string"))).alias(
            "text"
        ),
    )
    for repair in (
        _unwrap_singleton_array,
        _deduplicate_payload,
        _extract_leading_object,
    ):
        payloads = payloads.withColumn("cut", repair(col("text"))).selectExpr(
            "message_id",
            f"nvl2({json_values.parse_strict('cut', 'map<string, string>')}, cut, text) AS text",
        )
    parsed = parse_messages(
        with_pushdown_barrier(
            payloads.selectExpr("message_id", "binary(text) AS data")
        ),
        decimal_comma=True,
    )
    return parsed.filter("reason IS NULL OR reason = 'bad_event_time'").select(
        "message_id", *EVENT_FIELDS
    )


class DeadLetterReplay(StreamJob):
    """Streams the dead-letter table and appends repairable messages to the stream table, once per message ID.

    Replays are incremental: each reads only the rows added since the last. The dead-letter table is never modified.
    """

    def __init__(self, ingestion: OrderIngestion) -> None:
        super().__init__(ingestion.spark, f"{ingestion.folder}/replay")
        self._ingestion = ingestion
        self._replayed = AppendOnlyTable(
            self.spark,
            f"{self.folder}/messages",
            f"message_id bigint, {ORDER_EVENTS_SCHEMA}",
        )

    def replay(self) -> DataFrame:
        """Process the dead-letter backlog and return all messages replayed so far."""
        return self.catch_up(self._ingestion.follow_dead_letters())

    def prepare(self, messages: DataFrame) -> DataFrame:
        repaired = deduplicate_stream(
            repair_messages(messages), ["message_id", *EVENT_FIELDS]
        )
        return repaired.withColumn("ingested_at", current_timestamp())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._ingestion.append_events(batch, batch_id)
            self._replayed.append(batch.drop("ingested_at"), batch_id)

    def result(self) -> DataFrame:
        return self._replayed.read()

    def report(self) -> DataFrame:
        """Return each dead letter's ID and rejection reason, plus its event and stored row count if replayed."""
        stored_events = lookup_join(
            self._ingestion.result(), self.result(), EVENT_FIELDS, "left_semi"
        )
        row_counts = stored_events.groupBy(*EVENT_FIELDS).agg(
            count("*").alias("stored_rows")
        )
        dead_letters = (
            self._ingestion.dead_letters().select("message_id", "reason").distinct()
        )
        return dead_letters.join(
            lookup_join(self.result(), row_counts, EVENT_FIELDS), "message_id", "left"
        ).select(
            "message_id",
            "reason",
            isnotnull("order_id").alias("replayed"),
            *EVENT_FIELDS,
            "stored_rows",
        )


def _unwrap_singleton_array(text: Column) -> Column:
    return when(
        text.startswith("[") & text.endswith("]"),
        _trim_json_whitespace(substring(text, 2, length(text) - 2)),
    )


def _deduplicate_payload(text: Column) -> Column:
    midpoint = floor(length(text) / 2).cast("int")
    first_half = _trim_json_whitespace(left(text, midpoint))
    second_half = _trim_json_whitespace(substr(text, midpoint + 1))
    return when(first_half == second_half, first_half)


def _extract_leading_object(text: Column) -> Column:
    """Extract the leading JSON object, or return null if the trailing text has an opening brace or double quote.

    Without those characters, the unmatched closing braces are exactly the ones in the trailing text.
    """

    def count_char(column: Column, char: str) -> Column:
        return length(column) - length(replace(column, lit(char)))

    without_strings = regexp_replace(text, json_values.STRING_PATTERN, "")
    closing_brace_count = (
        count_char(text, "}")
        - count_char(without_strings, "}")
        + count_char(without_strings, "{")
    )
    leading_object = left(
        text,
        length(call_function("substring_index", text, lit("}"), closing_brace_count))
        + 1,
    )
    return when(~substr(text, length(leading_object) + 1).rlike('[{"]'), leading_object)


def _trim_json_whitespace(text: Column) -> Column:
    return btrim(text, lit(_JSON_WHITESPACE))
