"""Predefined analytics queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, estimates, funnel, identity, revenue
from tillhouse.models.frames import ModelFrames
from tillhouse.periods import REPORTING_DATE
from tillhouse.session import create_scratch_dir
from tillhouse.sources.tables import VersionedTable


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net revenue with rolling seven-day and month-to-date totals."""
    return revenue.daily_trend(ModelFrames(spark, data_dir).order_lines)


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    return revenue.category_growth(
        ModelFrames(spark, data_dir).mart_revenue_by_category
    )


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's month-over-month revenue change into volume, price and range effects."""
    models = ModelFrames(spark, data_dir)
    return revenue.revenue_bridge(models.order_lines, models.stg_products)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by net revenue per category and month."""
    models = ModelFrames(spark, data_dir)
    return revenue.top_products(models.order_lines, models.stg_products)


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net revenue, orders and customers by city and country, with subtotals and a grand total."""
    models = ModelFrames(spark, data_dir)
    return revenue.by_geography(models.order_lines, models.stg_customers)


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share and value of completed, failed and open orders."""
    return revenue.status_mix(ModelFrames(spark, data_dir).order_facts)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share."""
    return revenue.abc_classes(ModelFrames(spark, data_dir).dim_products)


def discount_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by category and discount band."""
    return revenue.discount_bands(ModelFrames(spark, data_dir).int_order_items)


def unified_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join batch and streaming sales by date and product."""
    models = ModelFrames(spark, data_dir)
    return revenue.unified_sales(models.order_lines, models.table("streaming_orders"))


def order_confirmation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of pending streaming orders confirmed, cancelled or still open, and the mean wait time."""
    return funnel.order_funnel(ModelFrames(spark, data_dir).table("streaming_orders"))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime spend, average order value, lost revenue and favourite category."""
    return customers.lifetime_value(ModelFrames(spark, data_dir).int_order_items)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(
        customers.rfm_measures(ModelFrames(spark, data_dir).order_lines, as_of)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(ModelFrames(spark, data_dir).stg_orders)


def customer_order_gaps(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize the gaps between each repeat customer's orders and flag overdue customers."""
    return customers.order_gaps(ModelFrames(spark, data_dir).stg_orders, as_of)


def lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five lookalikes per customer by similarity of purchased products."""
    return customers.lookalikes(ModelFrames(spark, data_dir).order_lines)


def fuzzy_customer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate account pairs by fuzzy name matching."""
    return identity.fuzzy_matches(ModelFrames(spark, data_dir).stg_customers)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into identities by shared emails and phone numbers."""
    return identity.identity_clusters(ModelFrames(spark, data_dir).stg_customers)


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist sketches per month and category, and roll them up into approximate order and customer counts."""
    items = ModelFrames(spark, data_dir).int_order_items
    summary_table = VersionedTable(spark, create_scratch_dir(spark, "category-reach"))
    summary_table.replace(estimates.reach_summaries(items))
    return estimates.category_reach(summary_table.read())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers for each order date."""
    return estimates.active_customers(ModelFrames(spark, data_dir).stg_orders)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and status group."""
    return estimates.order_value_quantiles(ModelFrames(spark, data_dir).order_facts)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customers and products in the ingested streaming orders."""
    return estimates.heavy_hitters(
        ModelFrames(spark, data_dir).table("streaming_orders")
    )
