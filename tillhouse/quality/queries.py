"""Predefined data quality checks and reports for a directory of input tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.incremental.catalogue import daily_catalogues
from tillhouse.ingest.bronze import load_bronze, parse_responses
from tillhouse.ingest.entities import ENTITIES, ORDERS, PRODUCTS
from tillhouse.ingest.extract import extract, extract_source_records
from tillhouse.models import silver
from tillhouse.models.frames import ModelFrames
from tillhouse.operators.stages import repartition_if_small
from tillhouse.periods import REPORTING_DATE
from tillhouse.plans.build import build_scratch_warehouse
from tillhouse.quality import checks, monitoring, reconciliation, rejects, suite
from tillhouse.schemas import BRONZE_SCHEMAS, TIME_COLUMNS
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import TABLE_TO_LAYER, Warehouse


def check_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on the bronze tables."""
    return checks.run_checks(Dataset(spark, data_dir).table, suite.BRONZE_CHECKS)


def check_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on the staging models."""
    return checks.run_checks(ModelFrames(spark, data_dir).table, suite.SILVER_CHECKS)


def check_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on the rows that a build would write to the gold tables."""
    return checks.run_checks(
        ModelFrames(spark, data_dir, share_lines=True).table, suite.GOLD_CHECKS
    )


def check_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate order IDs in the order fact table, which has one row per staged order."""
    return reconciliation.find_duplicate_orders(ModelFrames(spark, data_dir).stg_orders)


def check_revenue_matches_items(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Build the order fact table, load a run date's orders into bronze, and list the totals that are now stale."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_scratch_warehouse(dataset, ["fct_orders"])
    landing_zone = LandingZone.scratch(spark)
    extract(dataset.table(ORDERS.response_table), ORDERS, landing_zone, run_date)
    load_bronze(landing_zone, warehouse, run_date, [ORDERS])
    return reconciliation.find_stale_order_totals(
        warehouse.table("fct_orders"), warehouse.table("int_order_items")
    )


def check_stream_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored streaming orders that lack a positive amount, a customer ID or a product ID."""
    return reconciliation.find_invalid_stream_orders(
        Dataset(spark, data_dir).table("streaming_orders")
    )


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and run every check on it. The report is returned even if checks fail."""
    return suite.run_suite(
        build_scratch_warehouse(Dataset(spark, data_dir), TABLE_TO_LAYER)
    ).report


def failed_check_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that fail uniqueness or accepted-values checks in bronze and silver."""
    return checks.find_failed_values(
        ModelFrames(spark, data_dir).table, suite.BRONZE_CHECKS + suite.SILVER_CHECKS
    )


def failed_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the silver and gold rows whose values are out of range."""
    load_table = ModelFrames(spark, data_dir, share_lines=True).table
    return checks.find_failed_rows(
        load_table, suite.SILVER_CHECKS + suite.GOLD_CHECKS, suite.ROW_KEYS
    )


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows that staging drops, and list each row's table, ID and rejection reason."""
    warehouse = Warehouse.scratch(
        Dataset(spark, data_dir), "raw_orders", "raw_products", "raw_customers"
    )
    reject_dfs = (
        df.select(
            lit(name).alias("table_name"),
            col(df.columns[0]).cast("string").alias("record_id"),
            "reason",
        )
        for name, df in rejects.quarantine_rejects(warehouse).items()
    )
    return reduce(DataFrame.union, reject_dfs)


def order_items_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders and items that would cause the line-item model to fail or under-report revenue."""
    return rejects.find_item_problems(Dataset(spark, data_dir).table("raw_orders"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product IDs referenced by batch or streaming orders but missing from silver."""
    models = ModelFrames(spark, data_dir)
    stream_orders = models.table("streaming_orders")
    return reconciliation.orphan_references(
        models.stg_orders,
        models.order_lines,
        stream_orders,
        models.stg_customers,
        models.stg_products,
    )


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields and JSON types each source returned on each run date."""
    dataset = Dataset(spark, data_dir)
    return monitoring.detect_schema_drift(
        {
            entity.name: extract_source_records(
                repartition_if_small(dataset.table(entity.response_table)), entity
            )
            for entity in ENTITIES
        }
    )


def source_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source calls by run date and outcome: records delivered, or the reason none were."""
    dataset = Dataset(spark, data_dir)
    return monitoring.summarise_call_outcomes(
        (entity, dataset.table(entity.response_table)) for entity in ENTITIES
    )


def mart_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly net revenue between the order fact table and the category mart."""
    models = ModelFrames(spark, data_dir, share_lines=True)
    return reconciliation.reconcile_monthly_net_revenue(
        models.order_facts, models.mart_revenue_by_category
    )


def line_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line items whose reported total differs from price times quantity."""
    return reconciliation.find_line_total_mismatches(
        ModelFrames(spark, data_dir).order_lines
    )


def order_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price on each incoming order line with the catalogue price as of its order date."""
    dataset = Dataset(spark, data_dir)
    orders = silver.stg_orders(parse_responses(dataset, ORDERS), carry=["run_date"])
    lines = silver.order_lines(orders, carry=["run_date"])
    return reconciliation.compare_catalogue_prices(
        lines, daily_catalogues(parse_responses(dataset, PRODUCTS))
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four bronze tables."""
    dataset = Dataset(spark, data_dir)
    return monitoring.profile_columns(
        {name: dataset.table(name) for name in BRONZE_SCHEMAS}
    )


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report the freshness of each timestamped table and each source, and flag stale feeds."""
    dataset = Dataset(spark, data_dir)
    timestamps_by_table = {
        name: dataset.table(name).select(column)
        for name, column in TIME_COLUMNS.items()
    }
    for entity in ENTITIES:
        timestamps_by_table[entity.response_table] = monitoring.get_delivery_times(
            entity, dataset.table(entity.response_table)
        )
    return monitoring.measure_freshness(timestamps_by_table, as_of)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in daily order volume relative to the rolling baseline."""
    return monitoring.detect_volume_anomalies(ModelFrames(spark, data_dir).stg_orders)


def ingestion_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly ingestion lag for order events in the streaming table."""
    return monitoring.measure_ingestion_lag(
        Dataset(spark, data_dir).table("streaming_orders")
    )
