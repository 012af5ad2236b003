"""The ML models are accurate on holdout data, and holdout data does not leak into training."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import create_df, collect_sorted_rows
from tillhouse.learning import queries
from tillhouse.learning.demand import forecast_units
from tillhouse.learning.order_failure import failure_scores
from tillhouse.learning.recommendations import recommend
from tillhouse.learning.repeat_purchase import repeat_purchase_scores
from tillhouse.learning.segments import MEASURES, segment_buyers
from tillhouse.models.frames import ModelFrames
from tillhouse.periods import FORECAST_START, HOLDOUT_START

LINES_SCHEMA = "order_id bigint, user_id bigint, order_date date, product_id bigint"


@pytest.fixture(scope="module")
def shop_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def shop(spark, shop_dir):
    return ModelFrames(spark, shop_dir, share_lines=True)


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def modularity(basket_items, group_col):
    """Return the mean fraction of co-purchased items in an item's own group, minus the fraction expected by chance."""
    degree = basket_items.groupby("order_id").order_id.transform("size") - 1
    within_group_degree = (
        basket_items.groupby(["order_id", group_col]).order_id.transform("size") - 1
    )
    has_edges = degree > 0
    return (within_group_degree / degree)[has_edges].mean() - (
        basket_items[group_col][has_edges].value_counts(normalize=True) ** 2
    ).sum()


def to_indexed_pandas(df, *index_cols):
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


def test_segments_have_low_within_cluster_variance(spark, shop_dir):
    buyers = to_indexed_pandas(queries.customer_segments(spark, shop_dir), "user_id")
    log_features = np.log1p(buyers[list(MEASURES)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(buyers)), buyers.segment].sum()
        <= 0.35 * (scaled_features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_rfm_profiles_get_separate_segments_despite_skew(spark, kinds):
    rows = [
        (user_id, 1, 1, float(user_id if user_id < kinds else 0))
        for user_id in range(300)
    ]
    rfm_df = create_df(
        spark,
        "user_id bigint, recency_days bigint, frequency bigint, monetary double",
        rows,
    )
    assert {
        segment for (segment,) in collect_sorted_rows(segment_buyers(rfm_df), "segment")
    } == set(range(kinds))


def test_repeat_purchase_model_is_accurate_without_data_leakage(shop):
    predictions = to_indexed_pandas(
        repeat_purchase_scores(shop.stg_orders, HOLDOUT_START), "user_id"
    )
    assert area_under_curve(predictions.probability, predictions.ordered_again) >= 0.75
    assert (
        abs(predictions.probability.mean() - predictions.ordered_again.mean()) <= 0.15
    )
    train_df = shop.stg_orders.where(col("order_date") < HOLDOUT_START)
    train_only_predictions = to_indexed_pandas(
        repeat_purchase_scores(train_df, HOLDOUT_START), "user_id"
    )
    np.testing.assert_allclose(
        train_only_predictions.probability, predictions.probability, atol=1e-9
    )


def test_order_failure_model_is_accurate_without_label_leakage(shop):
    predictions = to_indexed_pandas(
        failure_scores(shop.stg_orders, shop.int_order_items, HOLDOUT_START), "order_id"
    )
    assert (
        predictions.probability.between(0, 1).all()
        and area_under_curve(predictions.probability, predictions.failed) >= 0.6
    )
    should_flip_label = (col("order_date") >= HOLDOUT_START) & (
        col("status") == "delivered"
    )
    flipped_df = shop.stg_orders.withColumn(
        "status", when(should_flip_label, "returned").otherwise(col("status"))
    )
    flipped_predictions = to_indexed_pandas(
        failure_scores(flipped_df, shop.int_order_items, HOLDOUT_START), "order_id"
    )
    np.testing.assert_allclose(
        flipped_predictions.probability, predictions.probability, atol=1e-9
    )


def test_recommendations_exclude_past_purchases_and_are_comparable_to_popularity_baseline(
    shop,
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for user_id, order_date, product_id in collect_sorted_rows(
        shop.order_lines.select("user_id", "order_date", "product_id").dropna()
    ):
        (train_purchases if order_date < HOLDOUT_START else holdout_purchases)[
            user_id
        ].add(product_id)
    popular_products = [
        product_id
        for product_id, _ in Counter(
            p for products in train_purchases.values() for p in products
        ).most_common()
    ]
    recommendations = to_indexed_pandas(
        recommend(shop.order_lines, HOLDOUT_START), "user_id", "rec_rank"
    )
    assert list(recommendations.index) == [
        (user_id, rank) for user_id in sorted(train_purchases) for rank in range(1, 11)
    ]
    hits = baseline_hits = 0
    for user_id, rows in recommendations.groupby("user_id"):
        assert (
            len(
                set(rows.product_id).intersection(popular_products)
                - train_purchases[user_id]
            )
            == 10
        )
        assert rows.score.is_monotonic_decreasing
        hits += bool(holdout_purchases[user_id].intersection(rows.product_id))
        baseline_hits += bool(
            holdout_purchases[user_id].intersection(
                [p for p in popular_products if p not in train_purchases[user_id]][:10]
            )
        )
    assert hits >= 0.8 * baseline_hits > 0


def test_recommendations_rank_co_purchased_products_above_best_sellers(spark):
    train_date = HOLDOUT_START - timedelta(days=1)
    co_purchase_rows = [
        (user_id, user_id, train_date, product_id)
        for user_id in range(4)
        for product_id in (1, 2)
    ]
    best_seller_rows = [(user_id, user_id, train_date, 3) for user_id in range(10, 16)]
    target_user_rows = [
        (99, 99, train_date, 1),
        (100, 99, HOLDOUT_START, 2),
        (101, 99, None, 4),
    ]
    recommendations = recommend(
        create_df(
            spark, LINES_SCHEMA, co_purchase_rows + best_seller_rows + target_user_rows
        ),
        HOLDOUT_START,
    ).where("user_id = 99")
    assert collect_sorted_rows(recommendations, "rec_rank", "product_id") == [
        (1, 2),
        (2, 3),
    ]


@pytest.mark.parametrize(("scale", "least_accuracy"), [("sf0.01", 0.2), ("sf0.1", 0.7)])
def test_category_text_classifier_meets_minimum_accuracy(
    spark, data_root, scale, least_accuracy
):
    products = to_indexed_pandas(
        queries.product_category_fill(spark, str(data_root / scale)), "product_id"
    )
    holdout = products[products.split == "test"]
    assert (holdout.index % 5 == 0).all() and products.predicted_category.notna().all()
    assert (
        holdout.predicted_category == holdout.known_category
    ).mean() >= least_accuracy


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(shop):
    forecast = to_indexed_pandas(
        forecast_units(shop.int_order_items, FORECAST_START),
        "product_category",
        "forecast_date",
    )
    assert (forecast.forecast_units >= 0).all() and (
        forecast.groupby("product_category").size() == 28
    ).all()
    assert (forecast.forecast_units - forecast.actual_units).abs().sum() < (
        forecast.naive_units - forecast.actual_units
    ).abs().sum()
    train_df = shop.int_order_items.where(col("order_date") < FORECAST_START)
    train_only_forecast = to_indexed_pandas(
        forecast_units(train_df, FORECAST_START), "product_category", "forecast_date"
    )
    assert train_only_forecast.forecast_units.equals(forecast.forecast_units)
