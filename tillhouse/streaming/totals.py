"""Streaming jobs that maintain running aggregates: revenue, trending products and data quality metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    col,
    collect_set,
    count,
    current_timestamp,
    date_trunc,
    desc,
    explode,
    expr,
    lit,
    struct,
    to_date,
    when,
    window,
)

from tillhouse.functions.money import CENTS, Money
from tillhouse.functions.text import normalize_code
from tillhouse.models.gold import or_unknown
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.stages import cached, materialize
from tillhouse.schemas import EVENT_FIELDS, ORDER_EVENTS_SCHEMA
from tillhouse.sources.tables import (
    AppendOnlyTable,
    DatePartitioning,
    MergingTable,
    VersionedTable,
)
from tillhouse.streaming.jobs import StreamJob, deduplicate_stream
from tillhouse.streaming.messages import parse_valid_messages, parse_messages

log = logging.getLogger(__name__)

ALLOWED_LATENESS = timedelta(hours=1)
TRENDING_TOP_N = 5
ALERT_THRESHOLD_PERCENT = 5

# Summing these types does not widen them, so all files in a table share the same schema.
_REMAINDER_TYPE = "decimal(38,18)"
_AMOUNT_SUM_COLUMNS = (
    "event_count bigint",
    f"amount_cents {CENTS}",
    "amount_vast double",
    f"amount_rest {_REMAINDER_TYPE}",
)


class RunningSums(MergingTable):
    """A table of running sums per key, updated by each batch. Columns are given as ``"name type"`` DDL strings."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_columns: Sequence[str],
        sum_columns: Sequence[str],
        partitioning: DatePartitioning | None = None,
    ) -> None:
        super().__init__(
            VersionedTable(
                spark, path, ", ".join([*key_columns, *sum_columns]), partitioning
            ),
            self.summed,
        )
        self.keys = [column.split()[0] for column in key_columns]
        self._sums = [column.split()[0] for column in sum_columns]

    def summed(self, df: DataFrame) -> DataFrame:
        """Aggregate the sum columns to one row per key."""
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self._sums)
        )


class HourlyRevenue(StreamJob):
    """Maintains the count and total amount of deduplicated events by event-time hour and status.

    Messages with no event time, or published more than an hour after it, go to a side table. Lateness depends
    only on a message's own event and publish times, so results are independent of batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._totals = RunningSums(
            spark,
            f"{folder}/totals",
            ["hour_start timestamp", "status string"],
            _AMOUNT_SUM_COLUMNS,
        )
        late_schema = (
            f"message_id bigint, publish_time timestamp, {ORDER_EVENTS_SCHEMA}"
        )
        self._set_aside = AppendOnlyTable(spark, f"{folder}/set_aside", late_schema)

    def prepare(self, messages: DataFrame) -> DataFrame:
        is_on_time = col("publish_time") <= col("event_time") + ALLOWED_LATENESS
        late_delivery = when(is_on_time, None).otherwise(
            struct("message_id", "publish_time")
        )
        return deduplicate_stream(
            parse_valid_messages(messages), [*EVENT_FIELDS, late_delivery.alias("late")]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            events = batch.filter("late IS NULL").withColumn(
                "status", expr(normalize_code("status"))
            )
            hour_start = date_trunc("hour", "event_time").alias("hour_start")
            self._totals.upsert(
                _with_amount_components(
                    events.select(hour_start, or_unknown("status"), "amount")
                ),
                batch_id,
            )
            late_messages = batch.filter("late IS NOT NULL").select(
                "late.*", *EVENT_FIELDS
            )
            self._set_aside.append(late_messages.hint("rebalance"), batch_id)

    def result(self) -> DataFrame:
        return _read_amount_totals(self._totals)

    def set_aside(self) -> DataFrame:
        """Return the deduplicated messages that were late or had no event time."""
        return self._set_aside.read()


class CategoryRevenue(StreamJob):
    """Maintains confirmed revenue by day, product category and customer country, with no lateness limit.

    Each batch is enriched from the staging models that ``tables`` returns at processing time. The models are
    recomputed and materialized only when their input files change.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tables: Callable[[str], DataFrame]
    ) -> None:
        super().__init__(spark, folder)
        key_columns = ["event_date date", "product_category string", "country string"]
        self._totals = RunningSums(
            spark, f"{folder}/totals", key_columns, _AMOUNT_SUM_COLUMNS
        )
        self._tables = tables
        self._stored: dict[str, tuple[set[str], DataFrame]] = {}

    def prepare(self, messages: DataFrame) -> DataFrame:
        confirmed = parse_valid_messages(messages).filter(
            f"amount > 0 AND {normalize_code('status')} = 'confirmed'"
        )
        return deduplicate_stream(confirmed, EVENT_FIELDS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        categories = self._current(
            "stg_products",
            "string(product_id) AS product_id",
            "category AS product_category",
        )
        countries = self._current("stg_customers", "customer_id", "country")
        enriched = lookup_join(
            lookup_join(batch, categories, "product_id"), countries, "customer_id"
        ).select(
            to_date("event_time").alias("event_date"),
            or_unknown("product_category"),
            or_unknown("country"),
            "amount",
        )
        self._totals.upsert(_with_amount_components(enriched), batch_id)

    def result(self) -> DataFrame:
        return _read_amount_totals(self._totals)

    def _current(self, name: str, *columns: str) -> DataFrame:
        table = self._tables(name)
        input_files = set(table.inputFiles())
        if name not in self._stored or self._stored[name][0] != input_files:
            self._stored[name] = input_files, materialize(table.selectExpr(*columns))
        return self._stored[name][1]


class TrendingProducts(StreamJob):
    """Counts distinct orders per product in one-hour windows that slide every 15 minutes.

    The state store holds one row per order, product and day, listing the windows that already counted the order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key_columns = ["window_start timestamp", "product_id string"]
        daily_partitioning = DatePartitioning("day", "to_date(window_start)")
        self._counts = RunningSums(
            spark,
            f"{folder}/counts",
            key_columns,
            ["order_count bigint"],
            daily_partitioning,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        windowed = parse_valid_messages(messages).select(
            window("event_time", "1 hour", "15 minutes")["start"].alias("window_start"),
            "product_id",
            "order_id",
        )
        seen_windows = (
            windowed.withColumn("batch", current_timestamp())
            .groupBy("product_id", "order_id", to_date("window_start").alias("day"))
            .agg(collect_set(struct("batch", "window_start")).alias("seen"))
        )
        prior_entries = F.filter(
            "seen", lambda entry: entry.batch < array_max("seen.batch")
        )
        new_windows = array_except("seen.window_start", prior_entries.window_start)
        return seen_windows.select(
            "product_id", explode(new_windows).alias("window_start")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch.withColumn("order_count", lit(1)), batch_id)

    def result(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the top five products by order count per window. If ``days`` is given, read only those partitions."""
        order_by = [desc("order_count"), "product_id"]
        top_products = top_per_group(
            self._counts.read(days),
            ["window_start"],
            order_by,
            TRENDING_TOP_N,
            "trend_rank",
        )
        return top_products.select(
            "window_start", "trend_rank", "product_id", "order_count"
        )


class QualityMonitor(StreamJob):
    """Tracks the rate of bad messages per publish hour and alerts when it exceeds five percent."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        sum_columns = [
            "message_rows bigint",
            "rejected_rows bigint",
            "nonpositive_rows bigint",
        ]
        self._hours = RunningSums(
            spark, f"{folder}/hours", ["hour_start timestamp"], sum_columns
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages).selectExpr(
            "date_trunc('hour', publish_time) AS hour_start",
            "1 AS message_rows",
            "int(reason IS NOT NULL) AS rejected_rows",
            "int(reason IS NULL AND amount <= 0) AS nonpositive_rows",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch, batch_id)
        alerts = lookup_join(
            self.result().filter("alert"),
            self._hours.last_upserted(),
            "hour_start",
            "left_semi",
        )
        alert_count, latest_hour = alerts.agg(
            count("*"), F.max("hour_start").cast("string")
        ).first()
        if alert_count:
            log.warning(
                "Batch %d: too many bad messages in %d hours, last at %s",
                batch_id,
                alert_count,
                latest_hour,
            )

    def result(self) -> DataFrame:
        bad_count = col("rejected_rows") + col("nonpositive_rows")
        total_count = col("message_rows")
        exceeds_threshold = bad_count * 100 > total_count * ALERT_THRESHOLD_PERCENT
        return self._hours.read().withColumns(
            {"bad_share": bad_count / total_count, "alert": exceeds_threshold}
        )


def _with_amount_components(events: DataFrame) -> DataFrame:
    components = Money.of("amount").parts("amount")
    return events.withColumns(
        components
        | {
            "amount_rest": components["amount_rest"].cast(_REMAINDER_TYPE),
            "event_count": lit(1),
        }
    )


def _read_amount_totals(totals: RunningSums) -> DataFrame:
    amount_total = Money.read("amount", with_rest=True).rounded()
    return totals.read().select(
        *totals.keys, "event_count", amount_total.alias("amount_total")
    )
