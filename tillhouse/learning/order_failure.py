"""Prediction of order cancellations and returns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    log1p,
    when,
    zeroifnull,
)

from tillhouse.learning.classifier import fit_probability
from tillhouse.models.gold import COMPLETED_STATUSES, FAILED_STATUSES, or_unknown
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import materialize, materialize_and_measure

# Weight, in orders, of the prior that smooths buyer and category failure rates towards the global rate.
PRIOR_ORDERS = 10


def failure_scores(orders: DataFrame, items: DataFrame, cutoff: date) -> DataFrame:
    """Return the ``failed`` label and predicted ``probability`` for each settled order on or after ``cutoff``.

    An order is settled if it has a date, has no duplicates, and has completed or failed. The model is trained
    on settled orders before the cutoff, using basket value, size and discounts, plus buyer and category
    failure rates. The buyer rate is leave-one-out: it excludes a training order's own label.
    """
    settled, metrics = materialize_and_measure(
        _settled_orders(orders, cutoff).join(
            _basket_features(items), "order_id", "left"
        ),
        shop_rate=avg("known_failure"),
    )
    global_rate = metrics["shop_rate"] or 0.0

    def smoothed_excess_rate(failures: Column, labelled_count: Column) -> Column:
        return (failures - labelled_count * global_rate) / (
            labelled_count + PRIOR_ORDERS
        )

    label_aggs = [
        zeroifnull(F.sum("known_failure")).alias("failures"),
        count("known_failure").alias("known"),
    ]
    order_categories = settled.select(
        "order_id", "known_failure", explode("categories").alias("category")
    )
    category_risk = smoothed_excess_rate(col("failures"), col("known"))
    category_risks = (
        lookup_join(
            order_categories,
            order_categories.groupBy("category").agg(*label_aggs),
            "category",
        )
        .groupBy("order_id")
        .agg(
            avg(category_risk).alias("mean_category_risk"),
            F.max(category_risk).alias("max_category_risk"),
        )
    )
    features_df = lookup_join(
        settled.drop("categories"),
        settled.groupBy("user_id").agg(*label_aggs),
        "user_id",
    )
    features_df = materialize(features_df.join(category_risks, "order_id", "left"))
    is_train = col("known_failure").isNotNull()
    features = [
        smoothed_excess_rate(
            col("failures") - zeroifnull("known_failure"),
            col("known") - is_train.cast("long"),
        ),
        *(
            zeroifnull(name)
            for name in (
                "mean_category_risk",
                "max_category_risk",
                "mean_discount",
                "max_discount",
            )
        ),
        *(log1p(greatest(col(name), lit(0))) for name in ("value", "lines")),
    ]
    probability = fit_probability(features_df.filter(is_train), "failed", features)
    return features_df.filter(~is_train).select(
        "order_id", "failed", probability.alias("probability")
    )


def _settled_orders(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return settled orders with a 0/1 ``known_failure`` label, which is null on or after the cutoff."""
    status = col("status")
    failed = when(
        status.isin(*COMPLETED_STATUSES, *FAILED_STATUSES),
        status.isin(*FAILED_STATUSES),
    )
    known_failure = when(col("order_date") < cutoff, col("failed").cast("int"))
    return (
        orders.withColumn("failed", failed)
        .groupBy("order_id")
        .agg(
            count("*").alias("rows"),
            *(F.max(name).alias(name) for name in ("user_id", "order_date", "failed")),
        )
        .filter("rows = 1 AND order_date IS NOT NULL AND failed IS NOT NULL")
        .select("order_id", "user_id", "failed", known_failure.alias("known_failure"))
    )


def _basket_features(items: DataFrame) -> DataFrame:
    discount = least(greatest(col("discount_pct"), lit(0.0)), lit(100.0))
    return items.groupBy("order_id").agg(
        count("*").alias("lines"),
        F.sum("discounted_line_total").alias("value"),
        avg(discount).alias("mean_discount"),
        F.max(discount).alias("max_discount"),
        collect_set(or_unknown("product_category")).alias("categories"),
    )
