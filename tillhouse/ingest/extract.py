"""Extract records from paginated source API responses and write them to the landing zone."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, struct, to_json
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions import json_values
from tillhouse.ingest.entities import Entity
from tillhouse.operators.stages import repartition_if_small
from tillhouse.periods import or_today
from tillhouse.session import map_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import LandingZone

# Columns that identify a record's source. Sorting by them, in this order, gives the order records were sent in.
LINEAGE_COLUMNS = ("run_date", "response_id", "position")


def extract_source_records(responses: DataFrame, entity: Entity) -> DataFrame:
    """Explode the response arrays into one row per object, with lineage columns and its JSON as ``record``.

    A body that is not a valid JSON object containing the entity's array is treated as a failed call and
    yields no records. Numeric literals are preserved exactly.
    """
    explode_expr = f"posexplode({json_values.extract_objects('body', entity.array_key)}) AS (position, record)"
    return (
        responses.withColumn("body", expr(json_values.protect_number_literals("body")))
        .selectExpr("run_date", "response_id", explode_expr)
        .filter("record IS NOT NULL")
        .selectExpr(
            *LINEAGE_COLUMNS,
            f"{json_values.restore_number_literals('record')} AS record",
        )
    )


def prepare_landing_records(responses: DataFrame, entity: Entity) -> DataFrame:
    """Run :func:`extract_source_records`, flattening records to string fields if ``entity.flatten`` is set."""
    if not entity.flatten:
        return extract_source_records(responses, entity)
    records = extract_source_records(
        responses.withColumn("body", expr(json_values.quote_numbers("body"))), entity
    )
    nested = records.select(
        *LINEAGE_COLUMNS,
        from_json("record", _build_schema_from_paths(entity.flatten.values())).alias(
            "nested"
        ),
    )
    flattened = struct(
        *(col(f"nested.{path}").alias(key) for key, path in entity.flatten.items())
    )
    return nested.select(
        *LINEAGE_COLUMNS,
        to_json(flattened, {"ignoreNullFields": "false"}).alias("record"),
    )


def extract(
    responses: DataFrame,
    entity: Entity,
    zone: LandingZone,
    run_date: date | None = None,
) -> None:
    """Write a run date's records (default: today) to the landing zone. A rerun overwrites only that date's folder."""
    run_date = or_today(run_date)
    zone.write(
        entity.name,
        run_date,
        prepare_landing_records(
            repartition_if_small(responses.filter(col("run_date") == run_date)), entity
        ),
    )


def extract_all(
    dataset: Dataset,
    entities: Iterable[Entity],
    zone: LandingZone,
    run_dates: Iterable[date],
) -> None:
    """Extract every entity for every run date. The folders are independent, so they are written concurrently."""

    def extract_partition(task: tuple[Entity, date]) -> None:
        entity, run_date = task
        extract(dataset.table(entity.response_table), entity, zone, run_date)

    map_concurrently(dataset.spark, extract_partition, product(entities, run_dates))


def _build_schema_from_paths(paths: Iterable[str]) -> StructType:
    """Build a nested schema with a string field at each dotted path."""
    child_paths: dict[str, list[str]] = defaultdict(list)
    for path in paths:
        key, *rest = path.split(".", 1)
        child_paths[key] += rest
    return StructType(
        [
            StructField(key, _build_schema_from_paths(rest) if rest else StringType())
            for key, rest in child_paths.items()
        ]
    )
