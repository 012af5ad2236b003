"""Training and scoring entry points that read a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.customers import rfm_measures
from tillhouse.learning import demand
from tillhouse.learning.categories import suggest_categories
from tillhouse.learning.order_failure import failure_scores
from tillhouse.learning.recommendations import recommend
from tillhouse.learning.repeat_purchase import repeat_purchase_scores
from tillhouse.learning.segments import segment_buyers
from tillhouse.models.frames import ModelFrames
from tillhouse.periods import FORECAST_START, HOLDOUT_START, REPORTING_DATE


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(rfm_measures(ModelFrames(spark, data_dir).order_lines, as_of))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return the top ten product recommendations for each buyer."""
    return recommend(ModelFrames(spark, data_dir).order_lines, cutoff)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict each buyer's probability of ordering again within 90 days."""
    return repeat_purchase_scores(ModelFrames(spark, data_dir).stg_orders, cutoff)


def order_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict each recent order's probability of being cancelled or returned."""
    models = ModelFrames(spark, data_dir)
    return failure_scores(models.stg_orders, models.int_order_items, cutoff)


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabelled products and for a held-out evaluation set."""
    return suggest_categories(ModelFrames(spark, data_dir).stg_products)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return a four-week forecast of daily unit sales per category, alongside actuals."""
    return demand.forecast_units(ModelFrames(spark, data_dir).int_order_items, start)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress purchased quantity on discount for each category."""
    return demand.discount_response(ModelFrames(spark, data_dir).int_order_items)
