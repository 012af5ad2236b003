"""Repeat purchase prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    date_diff,
    lit,
    log1p,
    when,
)

from tillhouse.learning.classifier import fit_probability

# Lookback windows for the order count features, in days before the cutoff.
_LOOKBACK_DAYS = (30, 90, 180)


def repeat_purchase_scores(
    orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the probability that each buyer seen before ``cutoff`` orders in the ``horizon_days`` starting then.

    The model is trained on a snapshot one horizon earlier, so its labels also predate the cutoff.
    The returned ``ordered_again`` is the ground truth and does not affect the probability.
    """
    features = [
        log1p("past_orders"),
        log1p("recency_days"),
        log1p("tenure_days"),
        col("recency_days") / col("tenure_days"),
        log1p(col("recency_days") * (col("past_orders") - 1) / col("tenure_days")),
        *(log1p(f"orders_in_{lookback}_days") for lookback in _LOOKBACK_DAYS),
    ]
    train_df = _buyer_features(
        orders, cutoff - timedelta(days=horizon_days), horizon_days
    )
    probability = fit_probability(train_df, "ordered_again", features)
    return _buyer_features(orders, cutoff, horizon_days).select(
        "user_id",
        "past_orders",
        "recency_days",
        "ordered_again",
        probability.alias("probability"),
    )


def _buyer_features(orders: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Build buyer features from orders before ``cutoff``, labelled by whether the buyer ordered within the horizon."""
    age_days = when(col("order_date") < cutoff, date_diff(lit(cutoff), "order_date"))
    return (
        orders.filter(col("order_date") < cutoff + timedelta(days=horizon_days))
        .groupBy("user_id")
        .agg(
            count_distinct(when(age_days.isNotNull(), col("order_id"))).alias(
                "past_orders"
            ),
            F.min(age_days).cast("long").alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            *(
                count_if(age_days <= lookback).alias(f"orders_in_{lookback}_days")
                for lookback in _LOOKBACK_DAYS
            ),
            bool_or(age_days.isNull()).alias("ordered_again"),
        )
        .filter("past_orders > 0")
    )
