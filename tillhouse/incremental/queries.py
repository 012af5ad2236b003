"""Incremental query entry points over a directory of input tables: initialize a table, then apply the responses."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.incremental.addresses import address_history
from tillhouse.incremental.catalogue import (
    PriceHistory,
    catalogue_changes,
    daily_catalogues,
)
from tillhouse.incremental.compaction import compact_stream_orders
from tillhouse.incremental.daily import DailyMerge
from tillhouse.incremental.orders import (
    OrderFactTable,
    RevenueMartTable,
    in_months,
    order_changes,
    restatements,
)
from tillhouse.incremental.upserts import (
    UpsertedTable,
    current_customers,
    current_products,
)
from tillhouse.ingest.bronze import parse_responses
from tillhouse.ingest.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, Entity
from tillhouse.models import gold, silver
from tillhouse.models.frames import ModelFrames
from tillhouse.operators.stages import materialize
from tillhouse.periods import REPORTING_DATE
from tillhouse.plans.build import build_scratch_warehouse
from tillhouse.session import create_scratch_dir, run_jobs_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import TABLE_TO_LAYER, LAYER_TABLES

# Gold columns affected by merging an order, customer or product.
_GOLD_OUTPUT_COLUMNS = """table_name order_id customer_id order_date status total_line_items net_order_total customer_name
customer_city customer_country city days_since_registration total_orders latest_order_date product_id category
list_price orders_containing_product total_revenue month_start product_category distinct_orders distinct_customers
units_sold net_revenue pct_of_monthly_revenue""".split()


def customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run date's profiles into the customer table and return the result."""
    customers = current_customers(spark, create_scratch_dir(spark, "customers"))
    return _upsert_every_run_date(
        Dataset(spark, data_dir), CUSTOMERS, silver.stg_customers, customers
    )


def products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run date's catalogue into the product table and return the result."""
    products = current_products(spark, create_scratch_dir(spark, "products"))
    return _upsert_every_run_date(
        Dataset(spark, data_dir), PRODUCTS, silver.stg_products, products
    )


def fct_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run date's orders into the order fact table and return the result."""
    dataset = Dataset(spark, data_dir)
    models = ModelFrames(spark, data_dir)
    customers = materialize(
        models.stg_customers.select("customer_id", "full_name", "city", "country")
    )
    facts = OrderFactTable(spark, create_scratch_dir(spark, "order-fact"))
    _, changes = run_jobs_concurrently(
        spark,
        lambda: facts.start(
            gold.fct_orders(models.stg_orders, models.order_lines, customers)
        ),
        lambda: order_changes(parse_responses(dataset, ORDERS), per=["run_date"]),
    )
    for run_date in dataset.run_dates(ORDERS.response_table):
        facts.merge(changes.filter(col("run_date") == run_date), customers)
    return facts.read()


def mart_late_orders_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the revenue mart with the orders from all run dates, and return it with refreshed months flagged."""
    models = ModelFrames(spark, data_dir)
    mart = RevenueMartTable(spark, create_scratch_dir(spark, "revenue-mart"))
    _, changes = run_jobs_concurrently(
        spark,
        lambda: mart.table.replace(models.mart_revenue_by_category),
        lambda: order_changes(parse_responses(Dataset(spark, data_dir), ORDERS)),
    )
    months = mart.refresh(models.stg_orders, changes, models.stg_products)
    return gold.sort_for_report(
        mart.table.read().withColumn("refreshed", in_months("month_start", months))
    )


def daily_merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily merge for every run date, rerun the last date, and return the union of the gold tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_scratch_warehouse(dataset, TABLE_TO_LAYER, REPORTING_DATE)
    job = DailyMerge(
        dataset,
        LandingZone.scratch(spark, compression="gzip"),
        warehouse,
        is_built=True,
    )
    run_dates = dataset.run_dates(*(entity.response_table for entity in ENTITIES))
    for run_date in run_dates + run_dates[-1:]:
        job.run(run_date)
    tables = (
        _select_gold_output(warehouse.table(name).withColumn("table_name", lit(name)))
        for name in LAYER_TABLES["gold"]
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tables
    ).select(_GOLD_OUTPUT_COLUMNS)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in monthly net revenue caused by new and amended orders across all run dates."""
    changes = order_changes(parse_responses(Dataset(spark, data_dir), ORDERS))
    return restatements(ModelFrames(spark, data_dir).stg_orders, changes)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's cities and countries with validity dates, from existing and incoming profiles."""
    dataset = Dataset(spark, data_dir)
    existing = dataset.table(CUSTOMERS.bronze_table)
    incoming = parse_responses(dataset, CUSTOMERS).select("run_date", *existing.columns)
    return address_history(existing.unionByName(incoming, allowMissingColumns=True))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price and category history across all run dates."""
    history = PriceHistory(spark, create_scratch_dir(spark, "price-history"))
    history.apply(daily_catalogues(parse_responses(Dataset(spark, data_dir), PRODUCTS)))
    return history.table.read()


def catalog_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that each run date's catalogue adds, removes or changes."""
    return catalogue_changes(
        daily_catalogues(parse_responses(Dataset(spark, data_dir), PRODUCTS))
    )


def streaming_orders_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a compacted copy of the streaming orders table."""
    stream_orders = Dataset(spark, data_dir).table("streaming_orders")
    return compact_stream_orders(
        stream_orders, create_scratch_dir(spark, "compaction")
    ).read()


def _select_gold_output(table: DataFrame) -> DataFrame:
    """Cast ``customer_id`` to string, since it is numeric in the fact table but a string in the dimension."""
    return table.withColumns(
        {
            name: col(name).cast("string")
            for name in table.columns
            if name == "customer_id"
        }
    )


def _upsert_every_run_date(
    dataset: Dataset,
    entity: Entity,
    staging_model: Callable[[DataFrame], DataFrame],
    target: UpsertedTable,
) -> DataFrame:
    _, records = run_jobs_concurrently(
        dataset.spark,
        lambda: target.start(staging_model(dataset.table(entity.bronze_table))),
        lambda: materialize(parse_responses(dataset, entity)),
    )
    for run_date in dataset.run_dates(entity.response_table):
        target.merge(
            staging_model(records.filter(col("run_date") == run_date)), run_date
        )
    return target.table.read()
