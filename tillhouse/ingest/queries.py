"""Batch ingestion entry points. Each reads a directory of input tables and writes to new scratch storage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, from_json, lit

from tillhouse.functions import json_values, scalars
from tillhouse.functions.sql_text import literal_table
from tillhouse.ingest import bronze
from tillhouse.ingest.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, Entity
from tillhouse.ingest.extract import extract, extract_all
from tillhouse.periods import REPORTING_DATE, RESTART_DATE
from tillhouse.session import create_scratch_dir
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import Warehouse


def extract_orders_and_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land orders and products for all run dates and return each record's ID and field count."""
    zone, run_dates = _land_all_run_dates(Dataset(spark, data_dir), [ORDERS, PRODUCTS])
    orders, products = (
        zone.read(entity.name, *run_dates).withColumn("entity", lit(entity.name))
        for entity in (ORDERS, PRODUCTS)
    )
    return (
        orders.union(products)
        .withColumn(
            "id", from_json("record", json_values.string_struct_type(["id"]))["id"]
        )
        .selectExpr(
            "entity",
            "run_date",
            f"{scalars.parse_integer('id')} AS record_id",
            "bigint(size(array_distinct(json_object_keys(record)))) AS field_count",
        )
    )


def extract_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land flattened customers for all run dates and read them back as string columns."""
    zone, run_dates = _land_all_run_dates(Dataset(spark, data_dir), [CUSTOMERS])
    customer = from_json("record", json_values.string_struct_type(CUSTOMERS.flatten))
    return (
        zone.read(CUSTOMERS.name, *run_dates)
        .withColumn("customer", customer)
        .select("run_date", "customer.*")
    )


def load_raw_orders(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Ingest orders for one run date and return the bronze table with each order's item count."""
    return _land_and_load(Dataset(spark, data_dir), ORDERS, run_date).select(
        "*", bronze.item_count()
    )


def load_raw_products(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Ingest products for one run date and return the bronze table."""
    return _land_and_load(Dataset(spark, data_dir), PRODUCTS, run_date)


def load_raw_customers(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Ingest customers for one run date and return the bronze table."""
    return _land_and_load(Dataset(spark, data_dir), CUSTOMERS, run_date)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load run dates in order into the same three bronze tables and return row and distinct ID counts per load."""
    dataset = Dataset(spark, data_dir)
    zone, run_dates = _land_all_run_dates(dataset, ENTITIES)
    warehouse = Warehouse.scratch(dataset)
    stats = [
        literal_table(
            spark,
            "run_date date, table_name string, loaded_rows bigint, distinct_ids bigint",
            [],
        )
    ]
    for run_date in run_dates:
        for name, count in bronze.load_bronze(zone, warehouse, run_date).items():
            table = warehouse.table(name)
            stats.append(
                table.select(
                    lit(run_date),
                    lit(name),
                    lit(count),
                    count_distinct(table.columns[0]),
                )
            )
    return reduce(DataFrame.union, stats)


def bronze_replace_run_date(
    spark: SparkSession, data_dir: str, reload_date: date = RESTART_DATE
) -> DataFrame:
    """Backfill the order history for all run dates, reload ``reload_date``, and return the history."""
    zone, run_dates = _land_all_run_dates(
        Dataset(spark, data_dir), [ORDERS], also=[reload_date]
    )
    history = bronze.BronzeHistory(spark, create_scratch_dir(spark, "order-history"))
    for run_date in [*run_dates, reload_date]:
        history.load(zone, run_date)
    return history.table.read().select("*", bronze.item_count()).drop("products")


def _land_all_run_dates(
    dataset: Dataset, entities: Sequence[Entity], also: Sequence[date] = ()
) -> tuple[LandingZone, list[date]]:
    zone = LandingZone.scratch(dataset.spark)
    run_dates = sorted(
        {*dataset.run_dates(*(entity.response_table for entity in entities)), *also}
    )
    extract_all(dataset, entities, zone, run_dates)
    return zone, run_dates


def _land_and_load(dataset: Dataset, entity: Entity, run_date: date) -> DataFrame:
    zone = LandingZone.scratch(dataset.spark)
    warehouse = Warehouse.scratch(dataset)
    extract(dataset.table(entity.response_table), entity, zone, run_date)
    bronze.load_bronze(zone, warehouse, run_date, [entity])
    return warehouse.table(entity.bronze_table)
