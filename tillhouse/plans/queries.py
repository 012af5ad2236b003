"""Built-in queries that run model builds and daily jobs on a directory of input tables, each in a new warehouse."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.functions import money
from tillhouse.models.gold import sort_for_report
from tillhouse.periods import ERASURE_CUTOFF, REPORTING_DATE
from tillhouse.plans import build, erasure
from tillhouse.plans.daily import DailyBatch
from tillhouse.schemas import BRONZE_SCHEMAS
from tillhouse.session import map_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import TABLE_TO_LAYER, Warehouse

_NET_AMOUNT_COLUMNS = {
    "int_order_items": "discounted_line_total",
    "dim_products": "total_revenue",
    "fct_orders": "net_order_total",
    "mart_revenue_by_category": "net_revenue",
}


def stg_orders(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Publish and read the silver view of cleaned orders."""
    return _build_and_read_model(spark, data_dir, "stg_orders", loaded_at=loaded_at)


def stg_products(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Publish and read the silver view with one cleaned row per product."""
    return _build_and_read_model(spark, data_dir, "stg_products", loaded_at=loaded_at)


def stg_customers(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Publish and read the silver view with each customer's latest profile."""
    return _build_and_read_model(spark, data_dir, "stg_customers", loaded_at=loaded_at)


def int_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the silver view of priced line items."""
    return _build_and_read_model(spark, data_dir, "int_order_items")


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Build and read the gold customer dimension table."""
    return _build_and_read_model(spark, data_dir, "dim_customers", as_of, loaded_at)


def dim_products(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Build and read the gold product dimension table."""
    return _build_and_read_model(spark, data_dir, "dim_products", loaded_at=loaded_at)


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the gold order fact table."""
    return _build_and_read_model(spark, data_dir, "fct_orders")


def mart_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold mart of monthly revenue by category, and return it sorted for reporting."""
    return sort_for_report(
        _build_and_read_model(spark, data_dir, "mart_revenue_by_category")
    )


def build_models(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build all eight models, and report each one's layer, materialization, row count and net revenue."""
    warehouse = build.build_scratch_warehouse(
        Dataset(spark, data_dir), build.MODEL_INPUTS, as_of
    )
    return reduce(
        DataFrame.union,
        (_summarise_model(warehouse, name) for name in build.MODEL_INPUTS),
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, and list the columns of every layer with their catalog descriptions."""
    warehouse = build.build_scratch_warehouse(
        Dataset(spark, data_dir), build.MODEL_INPUTS, REPORTING_DATE
    )
    published = [
        name
        for name in TABLE_TO_LAYER
        if name in build.resolve_upstream(build.MODEL_INPUTS)
    ]
    return warehouse.dictionary(published).filter("column_name <> 'loaded_at'")


def customer_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = ERASURE_CUTOFF
) -> DataFrame:
    """Build a warehouse, erase customers last active before ``cutoff``, and count each customer's remaining rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(dataset)
    map_concurrently(
        spark,
        lambda name: warehouse.bronze.replace_table(name, dataset.table(name)),
        BRONZE_SCHEMAS,
    )
    build.build_models(warehouse, as_of=REPORTING_DATE)
    return erasure.count_remaining_rows(
        warehouse, erasure.erase_inactive_customers(warehouse, cutoff).customers
    )


def daily_batch_run(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Run the daily job end to end, and return the revenue mart even if data quality checks fail."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(dataset, "streaming_orders")
    DailyBatch(dataset, LandingZone.scratch(spark), warehouse).run(run_date)
    return sort_for_report(warehouse.table("mart_revenue_by_category"))


def daily_batch_restart(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Simulate recovery from an interrupted run and return the order fact table.

    The previous day's run completes. The run for ``run_date`` is interrupted after the first of its three
    bronze loads, and a new job then resumes it.
    """
    dataset = Dataset(spark, data_dir)
    zone = LandingZone.scratch(spark)
    warehouse = Warehouse.scratch(dataset)
    DailyBatch(dataset, zone, warehouse).refresh(run_date - timedelta(days=1))
    with suppress(InterruptedError):
        DailyBatch(dataset, zone, warehouse, on_progress=_stop_after_orders).refresh(
            run_date
        )
    DailyBatch(dataset, zone, warehouse).refresh(run_date)
    return warehouse.table("fct_orders")


def _stop_after_orders(step: str) -> None:
    if step == "raw_orders":
        raise InterruptedError("stopped after loading raw_orders")


def _build_and_read_model(
    spark: SparkSession,
    data_dir: str,
    name: str,
    as_of: date | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    return (
        build.build_scratch_warehouse(
            Dataset(spark, data_dir), [name], as_of, loaded_at
        )
        .table(name)
        .drop("loaded_at")
    )


def _summarise_model(warehouse: Warehouse, name: str) -> DataFrame:
    catalog_table = warehouse.spark.catalog.getTable(
        warehouse.layer_of(name).qualified(name)
    )
    return warehouse.table(name).select(
        lit(name).alias("model_name"),
        lit(TABLE_TO_LAYER[name]).alias("layer"),
        lit("view" if catalog_table.tableType == "VIEW" else "table").alias(
            "stored_as"
        ),
        count("*").alias("row_count"),
        money.total(_NET_AMOUNT_COLUMNS.get(name, "double(NULL)")).alias("net_total"),
    )
