"""Monitoring reports for incoming data: column profiles, schema drift, failed calls, volume, freshness and lag."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count_if,
    date_add,
    date_trunc,
    expr,
    lit,
    median,
    size,
    timestamp_diff,
    to_timestamp,
    unix_micros,
    when,
    zeroifnull,
)

from tillhouse.functions import json_values
from tillhouse.functions.sql_text import identifier, literal, literal_table
from tillhouse.functions.text import is_blank, is_padded
from tillhouse.ingest.entities import Entity
from tillhouse.operators.calendar import fill_missing_days, explode_trailing_windows
from tillhouse.operators.distinct import count_ids_and_sum
from tillhouse.operators.ranking import exact_quantiles
from tillhouse.operators.stages import materialize, repartition_if_small
from tillhouse.quality.checks import ERROR, PASS, WARN

BASELINE_DAYS = 28
LATE_AFTER = timedelta(hours=1)
STALE_WARNING = timedelta(days=1)
STALE_ERROR = timedelta(days=7)

# Strings at least as long as a SHA-256 hex digest are hashed to reduce shuffle size.
_DIGEST_LENGTH = 64


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per table column, covering nulls, distinct values, skew and blank or padded strings.

    Each table is scanned once, and all its columns are aggregated in the same shuffle.
    """
    columns = [
        (name, column, dtype)
        for name, df in tables.items()
        for column, dtype in df.dtypes
    ]
    struct_exprs = {name: [] for name in tables}
    for column_id, (name, column, dtype) in enumerate(columns):
        struct_exprs[name].append(
            _profile_struct_sql(column_id, identifier(column), dtype)
        )
    unpivoted = reduce(
        DataFrame.union,
        (
            repartition_if_small(df).selectExpr(
                f"inline(array({', '.join(struct_exprs[name])}))"
            )
            for name, df in tables.items()
        ),
    )
    column_stats = (
        unpivoted.groupBy(*unpivoted.columns)
        .agg(F.count("*").alias("rows"))
        .groupBy("number")
        .agg(
            F.sum("rows").alias("row_count"),
            expr("sum(rows) FILTER (WHERE value IS NULL) AS null_count"),
            F.count("value").alias("distinct_count"),
            expr("max(rows) FILTER (WHERE value IS NOT NULL) AS top_value_rows"),
            expr("sum(rows) FILTER (WHERE blank) AS blank_count"),
            expr("sum(rows) FILTER (WHERE padded AND NOT blank) AS padded_count"),
            F.max("length").cast("long").alias("max_length"),
        )
    )
    column_metadata = literal_table(
        unpivoted.sparkSession,
        "number int, table_name string, column_name string, is_text boolean",
        (
            (column_id, name, column, dtype == "string")
            for column_id, (name, column, dtype) in enumerate(columns)
        ),
    )
    return column_metadata.join(column_stats, "number", "left").select(
        "table_name",
        "column_name",
        *(
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count", "top_value_rows")
        ),
        *(
            when(col("is_text"), zeroifnull(name)).alias(name)
            for name in ("blank_count", "padded_count")
        ),
        "max_length",
    )


def detect_schema_drift(records: Mapping[str, DataFrame]) -> DataFrame:
    """Count source records by entity, run date, field name and JSON type.

    ``is_new`` flags a field and type combination not seen on any of the entity's earlier run dates.
    """
    entries_sql = "map_entries(from_json(record, 'map<string, variant>'))"
    to_field_sql = f"entry -> struct(entry.key AS field_name, {json_values.type_name('entry.value')} AS json_type)"
    # Append a null entry to count the record itself, so the same pass yields the record_share denominator.
    fields_sql = f"inline(array_append(array_distinct(transform({entries_sql}, {to_field_sql})), NULL))"
    counts = (
        reduce(
            DataFrame.union,
            (
                df.selectExpr(f"{literal(entity)} AS entity", "run_date", fields_sql)
                for entity, df in records.items()
            ),
        )
        .groupBy("entity", "run_date", "field_name", "json_type")
        .agg(F.count("*").alias("record_count"))
    )
    counts = materialize(counts)
    daily_totals = counts.filter("field_name IS NULL").select(
        "entity",
        "run_date",
        col("record_count").alias("all_records"),
        F.min("run_date").over(Window.partitionBy("entity")).alias("first_run_date"),
    )
    first_seen = F.min("run_date").over(
        Window.partitionBy("entity", "field_name", "json_type")
    )
    return (
        counts.filter("field_name IS NOT NULL")
        .join(daily_totals, ["entity", "run_date"])
        .select(
            *counts.columns,
            (col("record_count") / col("all_records")).alias("record_share"),
            (
                (col("run_date") == first_seen)
                & (col("run_date") > col("first_run_date"))
            ).alias("is_new"),
        )
    )


def summarise_call_outcomes(responses: Iterable[tuple[Entity, DataFrame]]) -> DataFrame:
    """Count source calls and returned records by entity, run date and outcome.

    Extraction skips failed calls, so this report is where source outages and malformed responses surface.
    """
    outcome = (
        when(col("records") > 0, "delivered")
        .when(col("records") == 0, "empty_page")
        .when(
            expr(
                f"{json_values.parse_strict('body', 'map<string, string>')} IS NOT NULL"
            ),
            "no_records_array",
        )
        .otherwise("not_json_object")
    )
    call_dfs = (
        repartition_if_small(df).select(
            lit(entity.name).alias("entity"),
            "run_date",
            "body",
            _record_count(entity).alias("records"),
        )
        for entity, df in responses
    )
    counts = (
        reduce(DataFrame.union, call_dfs)
        .groupBy("entity", "run_date", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("call_count"),
            zeroifnull(F.sum("records")).alias("record_count"),
        )
    )
    total_calls = F.sum("call_count").over(Window.partitionBy("entity", "run_date"))
    return counts.withColumn("call_share", col("call_count") / total_calls)


def get_delivery_times(entity: Entity, responses: DataFrame) -> DataFrame:
    """Return each call's run date as a timestamp for :func:`measure_freshness`, or null if it returned no records."""
    return repartition_if_small(responses).select(
        when(_record_count(entity) > 0, to_timestamp("run_date")).alias("run_date")
    )


def measure_freshness(
    timestamps_by_table: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Return the age of each table's latest row at the end of the ``as_of`` day, with a freshness outcome.

    ``timestamps_by_table`` maps each table name to a DataFrame with a single timestamp column. Future-dated
    rows are counted but do not affect freshness.
    """
    cutoff = date_add(lit(as_of), 1).cast("timestamp")
    latest_ts = col("newest")
    stats_dfs = (
        df.toDF("time").select(
            lit(name).alias("table_name"),
            lit(df.columns[0]).alias("column_name"),
            count_if(col("time").isNull()).alias("untimed_rows"),
            count_if(col("time") >= cutoff).alias("future_rows"),
            F.max(when(col("time") < cutoff, col("time"))).alias("newest"),
        )
        for name, df in timestamps_by_table.items()
    )
    outcome = (
        when(latest_ts >= cutoff - STALE_WARNING, PASS)
        .when(latest_ts >= cutoff - STALE_ERROR, WARN)
        .otherwise(ERROR)
    )
    age_hours = timestamp_diff("HOUR", latest_ts, cutoff)
    return reduce(DataFrame.union, stats_dfs).withColumns(
        {"age_hours": age_hours, "outcome": outcome}
    )


def detect_volume_anomalies(orders: DataFrame) -> DataFrame:
    """Classify each calendar day's order count against the median of the preceding four weeks."""
    daily_counts = count_ids_and_sum(
        orders.filter("order_date IS NOT NULL"), ["order_date"], {"n": "order_id"}
    )
    filled_counts = fill_missing_days(materialize(daily_counts), "order_date").fillna(
        {"n": 0}
    )
    count = col("order_count")
    baseline = col("baseline")
    verdict = (
        when(baseline.isNull(), "no_baseline")
        .when(count > 2 * baseline, "spike")
        .when(count < baseline / 2, "drop")
        .otherwise("normal")
    )
    return (
        explode_trailing_windows(filled_counts, "order_date", BASELINE_DAYS + 1)
        .groupBy("order_date")
        .agg(
            expr("max(n) FILTER (WHERE days_ago = 0) AS order_count"),
            when(
                F.count("*") > BASELINE_DAYS,
                median(when(col("days_ago") > 0, col("n"))),
            ).alias("baseline"),
        )
        .filter(count.isNotNull())
        .withColumn("verdict", verdict)
    )


def measure_ingestion_lag(stream_orders: DataFrame) -> DataFrame:
    """Summarise event-to-ingestion lag by ingestion hour, with exact percentiles in microseconds."""
    lags = stream_orders.select(
        date_trunc("hour", "ingested_at").alias("hour_start"),
        (unix_micros("ingested_at") - unix_micros("event_time")).alias("lag"),
    )
    counts = lags.groupBy("hour_start").agg(
        F.count("*").alias("row_count"),
        count_if(col("lag").isNull()).alias("untimed_rows"),
        count_if(col("lag") < 0).alias("early_rows"),
        count_if(col("lag") > LATE_AFTER // timedelta(microseconds=1)).alias(
            "late_rows"
        ),
    )
    quantiles = {
        "p50_lag_us": Fraction(1, 2),
        "p95_lag_us": Fraction(95, 100),
        "max_lag_us": Fraction(1),
    }
    return counts.join(
        exact_quantiles(lags, "lag", ["hour_start"], quantiles), "hour_start", "left"
    )


def _record_count(entity: Entity) -> Column:
    return size(
        array_compact(expr(json_values.extract_objects("body", entity.array_key)))
    )


def _profile_struct_sql(column_id: int, column: str, dtype: str) -> str:
    if dtype == "string":
        text = column
        value = f"if(octet_length({column}) >= {_DIGEST_LENGTH}, sha2({column}, 256), {column})"
    else:
        text = "string(NULL)"
        # Add zero to normalise -0.0 to 0.0; they are equal but would cast to different strings.
        value = f"string({column} + 0)" if dtype == "double" else f"string({column})"
    return (
        f"struct({column_id} AS number, {value} AS value, length({text}) AS length, "
        f"{is_blank(text)} AS blank, {is_padded(text)} AS padded)"
    )
