"""Load landing zone records into typed bronze tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, json_array_length

from tillhouse.functions import json_values, scalars
from tillhouse.functions.sql_text import identifier, literal
from tillhouse.ingest.entities import ENTITIES, ORDERS, Entity, Field
from tillhouse.ingest.extract import prepare_landing_records
from tillhouse.operators.stages import with_pushdown_barrier, repartition_if_small
from tillhouse.periods import or_today
from tillhouse.schemas import BRONZE_SCHEMAS, RAW_ORDERS_SCHEMA
from tillhouse.session import map_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import DatePartitioning, VersionedTable
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ORDER_HISTORY_SCHEMA = f"run_date date, {RAW_ORDERS_SCHEMA}"

_READERS: dict[str, Callable[[json_values.JsonField], str]] = {
    "text": lambda json_field: json_field.scalar(),
    "whole number": lambda json_field: scalars.parse_integer(json_field.text),
    "number": lambda json_field: scalars.parse_finite_double(json_field.text),
    "timestamp": lambda json_field: scalars.parse_iso_date_or_timestamp(
        json_field.text
    ),
    "item list": lambda json_field: f"coalesce({json_field.json()}, '[]')",
}

# By default, Spark writes JSON timestamps with only millisecond precision.
_EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Parse the JSON ``record`` column into the entity's bronze columns, placed after any other columns.

    Supports batch and streaming DataFrames. Missing fields become null and unknown fields are dropped. A value
    that cannot be converted to its column's type fails the job, because a silent null would hide a broken source.
    """
    passthrough_columns = [column for column in records.columns if column != "record"]
    keys = [field.key for field in entity.fields]
    parsed = json_values.parse_strict("protected", json_values.string_struct_type(keys))
    restored = (
        f"{json_values.restore_number_literals(f'parsed.{key}')} AS {key}"
        for key in map(identifier, keys)
    )
    with_fields = (
        records.selectExpr(
            "*", f"{json_values.protect_number_literals('record')} AS protected"
        )
        .selectExpr(
            "*",
            f"{scalars.require_converted(parsed, 'record', 'landed record is no JSON object')} AS parsed",
        )
        .selectExpr("*", f"struct({', '.join(restored)}) AS fields")
    )
    typed = with_fields.selectExpr(
        *passthrough_columns,
        *(f"{_parse_field(field)} AS {field.column}" for field in entity.fields),
        *(
            f"{literal(value)} AS {column}"
            for column, value in entity.constants.items()
        ),
    )
    return with_pushdown_barrier(typed)


def parse_responses(
    dataset: Dataset, entity: Entity, run_date: date | None = None
) -> DataFrame:
    """Parse responses directly into bronze rows with lineage columns, optionally filtered to one run date."""
    responses = dataset.table(entity.response_table)
    if run_date:
        responses = responses.filter(col("run_date") == run_date)
    return parse_records(
        prepare_landing_records(repartition_if_small(responses), entity), entity
    )


def load_bronze(
    zone: LandingZone,
    warehouse: Warehouse,
    run_date: date | None = None,
    entities: Sequence[Entity] = ENTITIES,
    on_loaded: Callable[[str], None] = lambda table: None,
) -> dict[str, int]:
    """Overwrite the entities' bronze tables with a run date's records (default: today) and return row counts.

    All new data is written concurrently before the tables are published one by one, so a failed write leaves
    every table unchanged. ``on_loaded`` is called with each table's name after it is published.
    """
    run_date = or_today(run_date)

    def prepare_table(entity: Entity) -> tuple[str, Callable[[], int]]:
        df = parse_records(zone.read(entity.name, run_date).drop("run_date"), entity)
        return entity.bronze_table, warehouse.bronze.prepare_table(
            entity.bronze_table, df
        )

    row_counts = {}
    for table, publish in map_concurrently(warehouse.spark, prepare_table, entities):
        row_counts[table] = publish()
        log.info("Loaded %d rows into %s", row_counts[table], table)
        on_loaded(table)
    return row_counts


class BronzeHistory:
    """The bronze rows of one entity across all run dates, partitioned by run date."""

    def __init__(self, spark: SparkSession, path: str, entity: Entity = ORDERS) -> None:
        schema = f"run_date date, {BRONZE_SCHEMAS[entity.bronze_table]}"
        self.table = VersionedTable(
            spark, path, schema, DatePartitioning("run_date", gather=False), dense=True
        )
        self._entity = entity

    def load(self, zone: LandingZone, run_date: date | None = None) -> DataFrame:
        """Overwrite and return one run date's partition (default: today). Other partitions are not rewritten."""
        run_date = or_today(run_date)
        self.table.replace_partitions(
            parse_records(zone.read(self._entity.name, run_date), self._entity),
            [run_date],
        )
        return self.table.read([run_date])


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines that :func:`load_json_lines` can read back losslessly."""
    df.write.option("timestampFormat", _EXPORT_TIMESTAMP_FORMAT).option(
        "ignoreNullFields", False
    ).json(path)


def load_json_lines(path: str, warehouse: Warehouse, table: str) -> int:
    """Overwrite a bronze table from JSON Lines, matching fields to columns by name, and return the row count.

    Extra fields are ignored. A line that does not match the table's schema fails the load.
    """
    df = (
        warehouse.spark.read.schema(BRONZE_SCHEMAS[table])
        .option("mode", "FAILFAST")
        .json(path)
    )
    return warehouse.bronze.replace_table(table, df)


def item_count() -> Column:
    """Return the length of a bronze order's ``products`` array, or null if it is not a JSON array."""
    return json_array_length("products").cast("long").alias("item_count")


def _parse_field(field: Field) -> str:
    json_field = json_values.JsonField("record", "fields", field.key)
    return scalars.require_converted(
        _READERS[field.kind](json_field),
        json_field.text,
        f"{field.key} is no {field.kind}",
    )
