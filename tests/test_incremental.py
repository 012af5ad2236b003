"""Incremental merges match a full rebuild, are idempotent and recover from failures. All customer data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests import awkward_shop
from tests.support import (
    assert_same_rows,
    customer,
    day,
    create_df,
    item,
    order,
    make_responses,
    collect_sorted_rows,
    write_dataset,
)
from tillhouse.incremental.compaction import compact_stream_orders
from tillhouse.incremental.daily import DailyMerge
from tillhouse.incremental.orders import OrderFactTable, RevenueMartTable
from tillhouse.incremental.upserts import current_customers
from tillhouse.ingest.entities import ORDERS
from tillhouse.models import gold, silver
from tillhouse.plans.build import build_scratch_warehouse
from tillhouse.schemas import (
    RAW_CUSTOMERS_SCHEMA,
    RAW_ORDERS_SCHEMA,
    RAW_PRODUCTS_SCHEMA,
    STREAMING_ORDERS,
)
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import LAYER_TABLES

JANUARY = day("2026-01-01")
FEBRUARY = day("2026-02-01")
MARCH = day("2026-03-01")

EXISTING_ORDERS = [
    *2 * [order(1, 1, "2026-01-05", [item(1)])],
    order(2, 1, "2026-02-05", [item(1)]),
    order(3, 1, None),
]
MOVED_TO_MARCH = order(1, 2, "2026-03-05", [item(1, 7.0)])


def stage_orders(spark, *rows):
    return silver.stg_orders(create_df(spark, RAW_ORDERS_SCHEMA, rows))


def stage_customers(spark, *rows):
    return silver.stg_customers(create_df(spark, RAW_CUSTOMERS_SCHEMA, rows))


def build_order_facts(spark, *rows):
    orders = stage_orders(spark, *rows)
    return gold.fct_orders(orders, silver.order_lines(orders), stage_customers(spark))


def test_failed_upsert_preserves_existing_profiles_and_can_be_retried(spark, tmp_path):
    customers = current_customers(spark, str(tmp_path))
    customers.start(
        stage_customers(
            spark, customer("1", city="old"), customer("2", registered_at="2025-01-01")
        )
    )
    updates_df = stage_customers(
        spark, customer("1", city="tied"), customer("2", city="older")
    )
    with pytest.raises(Exception, match="halfway"):
        customers.merge(
            updates_df.withColumn("city", raise_error("halfway").cast("string")), MARCH
        )
    assert collect_sorted_rows(customers.table.read(), "customer_id", "city") == [
        ("1", "Old"),
        ("2", None),
    ]
    customers.merge(updates_df, MARCH)
    assert collect_sorted_rows(customers.table.read(), "city", "source_run_date") == [
        (None, None),
        ("Tied", MARCH),
    ]


def test_merge_preserves_monthly_partitions_and_compaction_rewrites_only_affected_ones(
    spark, tmp_path
):
    facts = OrderFactTable(spark, str(tmp_path), max_recent_share=100)
    facts.start(build_order_facts(spark, *EXISTING_ORDERS))
    initial_dirs = facts.monthly.folders()
    with pytest.raises(Exception, match="is no whole number"):
        facts.merge(
            stage_orders(spark, order(2, items=[item("sku-9")])), stage_customers(spark)
        )
    for _ in range(2):
        facts.merge(stage_orders(spark, MOVED_TO_MARCH), stage_customers(spark))
    expected = build_order_facts(spark, MOVED_TO_MARCH, *EXISTING_ORDERS[2:]).toArrow()
    assert_same_rows(facts.read(), expected)
    assert facts.monthly.folders() == initial_dirs
    facts.fold()
    assert_same_rows(facts.monthly.read(), expected)
    compacted_dirs = facts.monthly.folders()
    assert set(compacted_dirs) == {None, FEBRUARY, MARCH} and all(
        compacted_dirs[month] == initial_dirs[month] for month in (None, FEBRUARY)
    )


def test_mart_refresh_clears_month_with_no_remaining_orders(spark, tmp_path):
    orders = stage_orders(spark, *EXISTING_ORDERS)
    products = silver.stg_products(create_df(spark, RAW_PRODUCTS_SCHEMA, []))
    mart = RevenueMartTable(spark, str(tmp_path))
    mart.table.replace(
        gold.mart_revenue_by_category(
            silver.int_order_items(silver.order_lines(orders), products)
        )
    )
    february_dirs = mart.table.folders()[FEBRUARY]
    for _ in range(2):
        assert mart.refresh(orders, stage_orders(spark, MOVED_TO_MARCH), products) == {
            JANUARY,
            MARCH,
        }
        assert collect_sorted_rows(mart.table.read(), "month_start", "net_revenue") == [
            (FEBRUARY, 10.0),
            (MARCH, 7.0),
        ]
    assert mart.table.folders()[FEBRUARY] == february_dirs


def test_daily_merge_upserts_orders_preserves_data_on_failure_and_rejects_earlier_dates(
    spark, zone, tmp_path
):
    updated_customer = {
        "login": {"uuid": "1"},
        "email": "one@shop.example",
        "location": {"city": "new"},
    }
    empty_order = {"id": 2, "userId": 1, "products": []}
    invalid_order = {"id": 9, "userId": 1, "date": "soon"}
    data_dir = write_dataset(
        tmp_path / "input",
        raw_orders=EXISTING_ORDERS[1:3],
        raw_customers=[customer("1", city="old")],
        order_responses=make_responses(
            "carts", ("2026-04-02", [empty_order]), ("2026-04-03", [invalid_order])
        ),
        product_responses=make_responses(
            "products", ("2026-04-02", [{"id": 1, "price": 10, "category": "toys"}])
        ),
        customer_responses=make_responses(
            "results", ("2026-04-02", [updated_customer])
        ),
    )
    warehouse = build_scratch_warehouse(
        Dataset(spark, data_dir), [*LAYER_TABLES["silver"], "streaming_orders"]
    )

    def run_merge(run_date):
        return DailyMerge(Dataset(spark, data_dir), zone, warehouse).run(day(run_date))

    assert run_merge("2026-04-02").passed
    with pytest.raises(Exception, match="date is no timestamp"):
        run_merge("2026-04-03")
    with pytest.raises(ValueError, match="is older than 2026-04-02"):
        run_merge("2026-04-01")
    facts, mart = map(warehouse.table, ("fct_orders", "mart_revenue_by_category"))
    assert collect_sorted_rows(
        facts, "order_id", "net_order_total", "customer_city"
    ) == [(1, 10.0, "New"), (2, None, "New")]
    assert collect_sorted_rows(
        mart, "month_start", "product_category", "net_revenue"
    ) == [(JANUARY, "toys", 10.0)]
    job = DailyMerge(Dataset(spark, data_dir), zone, warehouse)
    assert collect_sorted_rows(
        job.history(ORDERS).table.read(), "run_date", "order_id"
    ) == [(day("2026-04-02"), 2)]
    assert collect_sorted_rows(job.prices.table.read(), "price", "valid_from") == [
        (10.0, day("2026-04-02"))
    ]


def test_compaction_writes_one_file_per_day_and_overwrites_on_rerun(spark, tmp_path):
    stream_orders = create_df(
        spark, STREAMING_ORDERS, awkward_shop.STREAMING_ORDERS
    ).repartition(4)
    compact_stream_orders(
        stream_orders.withColumn("event_time", lit(MARCH).cast("timestamp")),
        str(tmp_path),
    )
    table = compact_stream_orders(stream_orders, str(tmp_path))
    file_counts = {
        event_date: len(list(Path(*partition_dirs).glob("*.parquet")))
        for event_date, partition_dirs in table.folders().items()
    }
    assert file_counts == {day("2026-03-20"): 1}
    assert table.read().agg(F.sum("copies")).first()[0] == len(
        awkward_shop.STREAMING_ORDERS
    )
