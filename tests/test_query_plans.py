"""Tests that the models' physical plans scale to large and skewed tables."""

from __future__ import annotations

import re

import pytest

from tillhouse.analytics.estimates import heavy_hitters
from tillhouse.learning.recommendations import recommend
from tillhouse.models import gold, silver
from tillhouse.models.frames import ModelFrames
from tillhouse.periods import HOLDOUT_START
from tillhouse.plans.build import build_scratch_warehouse
from tillhouse.session import settings
from tillhouse.sources.dataset import Dataset
from tillhouse.streaming.messages import read_messages
from tillhouse.streaming.orders import EventDeduplication

# Disable automatic broadcasts and lower the AQE size thresholds so a few megabytes behave like large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.fixture
def models(spark, awkward_dir):
    return ModelFrames(spark, awkward_dir)


@pytest.fixture
def skewed_orders(spark):
    """Return staged orders where one order ID, one user and one product each account for a third of the rows."""
    raw_orders_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 1, id) AS order_id",
        "if(id % 3 = 1, 1, id) AS user_id",
        "timestamp_seconds(pmod(hash(id), 2000000000)) AS date",
        "to_json(array(struct(if(id % 3 = 2, 1, id) AS id, id AS price, 1 AS quantity))) AS products",
        "md5(string(id)) AS status",
    )
    return silver.stg_orders(raw_orders_df)


def test_dim_customers_uses_predicate_pushdown_and_column_pruning(models, plan_of):
    plan = plan_of(models.dim_customers)
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(user_id)]" in plan
    assert "ReadSchema: struct<order_id:bigint,user_id:bigint,date:timestamp>" in plan


def test_stg_customers_partially_deduplicates_before_shuffle(models, plan_of):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        plan_of(models.stg_customers),
    )


def test_revenue_mart_scans_orders_once_and_avoids_expensive_operators(models, plan_of):
    plan = plan_of(models.mart_revenue_by_category)
    assert len(re.findall(r"FileScan parquet \[order_id", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_order_items_use_skew_join_when_products_cannot_be_broadcast(
    spark, models, skewed_orders, plan_of
):
    with settings(spark, LARGE_DATA_CONF):
        items_df = silver.int_order_items(
            silver.order_lines(skewed_orders), models.stg_products
        )
        assert items_df.toArrow().num_rows == 30_000
    assert plan_of(items_df).count("Join(skew=true)") == 1


def test_fct_orders_uses_skew_joins_for_hot_order_and_user_keys(
    spark, models, skewed_orders, plan_of
):
    with settings(spark, LARGE_DATA_CONF):
        facts_df = gold.fct_orders(
            skewed_orders, silver.order_lines(skewed_orders), models.stg_customers
        )
        assert facts_df.toArrow().num_rows == 30_000
    assert plan_of(facts_df).count("Join(skew=true)") == 2


def test_fct_orders_does_not_shuffle_derived_columns(spark, models, plan_of):
    with settings(spark, LARGE_DATA_CONF):
        post_shuffle_plan, _, shuffle_plan = plan_of(models.fct_orders).partition(
            "Exchange"
        )
    assert "status_group" in post_shuffle_plan
    assert shuffle_plan and not re.search(
        "customer_id_str|order_year|order_month|order_day_of_week|status_group",
        shuffle_plan,
    )


def test_published_order_items_view_does_not_shuffle_json(spark, data_root, plan_of):
    items_df = build_scratch_warehouse(
        Dataset(spark, str(data_root / "sf0.1")), ["int_order_items"]
    ).table("int_order_items")
    assert not re.search("REBALANCE|RoundRobin", plan_of(items_df))


def test_recommendations_do_not_broadcast_per_user_data(spark, data_root, plan_of):
    plan = plan_of(
        recommend(
            ModelFrames(spark, str(data_root / "sf0.001")).order_lines, HOLDOUT_START
        )
    )
    assert re.search(r"Join .*popular_rank", plan)
    assert not re.search(r"Broadcast\w*Join .*(popular_rank|user_id|source)", plan)


def test_frequent_item_sketches_are_merged_in_two_stages(models, plan_of):
    plan = plan_of(heavy_hitters(models.table("streaming_orders")))
    assert re.search(
        r"(?s)Exchange SinglePartition.*Exchange hashpartitioning\(group", plan
    )


def test_stateful_stream_writes_micro_batches_with_aqe(
    spark, awkward_dir, tmp_path, plan_of
):
    plans = []

    class PlanCapturingDeduplication(EventDeduplication):
        def store(self, batch_df, batch_id):
            plans.append(plan_of(batch_df.groupBy("customer_id").count()))
            super().store(batch_df, batch_id)

    PlanCapturingDeduplication(spark, str(tmp_path)).catch_up(
        read_messages(spark, f"{awkward_dir}/order_messages.parquet")
    )
    assert len(plans) == 1 and "AdaptiveSparkPlan" in plans[0]
