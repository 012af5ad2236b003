"""Tests for the model build, the daily batch job and the CLI."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tests import awkward_shop
from tests.support import (
    day,
    make_event,
    create_df,
    item,
    messages,
    new_namespaces,
    order,
    make_responses,
    collect_sorted_rows,
    write_dataset,
)
from tillhouse import cli
from tillhouse.catalog import discover_queries
from tillhouse.plans.build import (
    BuildError,
    build_models,
    open_warehouse,
    build_scratch_warehouse,
)
from tillhouse.plans.daily import DailyBatch
from tillhouse.schemas import RAW_ORDERS_SCHEMA
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.tables import VersionedTable
from tillhouse.sources.warehouse import TABLE_TO_LAYER, Warehouse
from tillhouse.streaming.registry import load_job

FIRST, SECOND = "2026-04-01", "2026-04-02"


def write_valid_dataset(data_dir, second_order_ids=(2,)):
    """Write synthetic responses for two run dates that, by default, pass all checks except a missing order date warning."""

    def make_carts(*order_ids):
        return [
            {"id": order_id, "userId": 1, "products": [item(1, total=10)]}
            for order_id in order_ids
        ]

    products = [{"id": 1, "price": 10, "category": "toys"}]
    profiles = [{"login": {"uuid": "1"}, "email": "one@shop.example"}]
    return write_dataset(
        data_dir,
        order_responses=make_responses(
            "carts", (FIRST, make_carts(1)), (SECOND, make_carts(*second_order_ids))
        ),
        product_responses=make_responses(
            "products", (FIRST, products), (SECOND, products)
        ),
        customer_responses=make_responses(
            "results", (FIRST, profiles), (SECOND, profiles)
        ),
    )


def run_command(*args):
    """Run a CLI command with fresh namespaces to simulate a new Spark application with an empty catalog."""
    namespace_args = (
        [f"--{layer}={name}" for layer, name in new_namespaces().items()]
        if "--warehouse" in args
        else []
    )
    return cli.main([*map(str, args), *namespace_args])


def test_views_reflect_bronze_changes_and_tables_require_rebuild(spark, awkward_dir):
    warehouse = build_scratch_warehouse(Dataset(spark, awkward_dir), ["dim_products"])
    units_sold_before = collect_sorted_rows(
        warehouse.table("dim_products"), "total_units_sold"
    )
    warehouse.bronze.replace_table(
        "raw_orders",
        create_df(spark, RAW_ORDERS_SCHEMA, [order(1, items=[item(5, quantity=7)])]),
    )
    assert collect_sorted_rows(warehouse.table("int_order_items"), "product_title") == [
        ("Twin",)
    ]
    assert (
        collect_sorted_rows(warehouse.table("dim_products"), "total_units_sold")
        == units_sold_before
    )
    built_models = build_models(warehouse, ["dim_products"])
    assert built_models == [
        "stg_orders",
        "stg_products",
        "int_order_items",
        "dim_products",
    ]
    assert max(
        collect_sorted_rows(warehouse.table("dim_products"), "total_units_sold")
    ) == (7,)


def test_model_failure_skips_only_downstream_models(spark, tmp_path):
    tables = awkward_shop.TABLES | {"raw_orders": [order(1, items=[item("sku-9")])]}
    dataset = Dataset(spark, write_dataset(tmp_path, **tables))
    warehouse = Warehouse.scratch(
        dataset, "raw_orders", "raw_products", "raw_customers"
    )
    with pytest.raises(BuildError) as exc_info:
        build_models(warehouse)
    assert list(exc_info.value.failed) == ["int_order_items"]
    assert exc_info.value.skipped == [
        "dim_products",
        "fct_orders",
        "mart_revenue_by_category",
    ]
    assert warehouse.gold.has("dim_customers") and not warehouse.gold.has("fct_orders")


def test_interrupted_run_resumes_in_new_application(spark, zone, warehouse, tmp_path):
    dataset = Dataset(spark, write_valid_dataset(tmp_path / "input"))
    DailyBatch(dataset, zone, warehouse).refresh(day(FIRST))

    def interrupt_after_orders_load(step):
        if step == "raw_orders":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        DailyBatch(dataset, zone, warehouse, interrupt_after_orders_load).refresh(
            day(SECOND)
        )
    landed_files = sorted(Path(zone.root).rglob("part-*"))
    reopened_warehouse = open_warehouse(spark, warehouse.root, new_namespaces())
    assert collect_sorted_rows(reopened_warehouse.table("stg_orders"), "order_id") == [
        (2,)
    ]
    assert collect_sorted_rows(reopened_warehouse.table("fct_orders"), "order_id") == [
        (1,)
    ]
    assert DailyBatch(dataset, zone, reopened_warehouse).refresh(day(SECOND)) == [
        "load",
        "build",
    ]
    assert collect_sorted_rows(reopened_warehouse.table("fct_orders"), "order_id") == [
        (2,)
    ]
    assert sorted(Path(zone.root).rglob("part-*")) == landed_files


def test_stage_failure_stops_downstream_stages(spark, zone, warehouse, tmp_path):
    job = DailyBatch(
        Dataset(spark, write_valid_dataset(tmp_path / "input", ["x"])), zone, warehouse
    )
    with pytest.raises(Exception, match="id is no whole number"):
        job.run(day(SECOND))
    assert not warehouse.bronze.has("raw_products") and not warehouse.silver.has(
        "stg_orders"
    )


def test_daily_command_fails_on_errors_but_not_warnings(spark, tmp_path):
    data_dir = write_valid_dataset(tmp_path / "input", second_order_ids=[2, 2])
    daily_args = (
        "daily",
        "--data",
        data_dir,
        "--landing",
        tmp_path / "landing",
        "--warehouse",
        tmp_path / "warehouse",
    )
    assert run_command(*daily_args, "--run-date", FIRST) == 0
    assert run_command(*daily_args, "--run-date", SECOND) == 1


def test_stages_run_as_separate_commands(spark, tmp_path, capsys):
    data_dir = write_valid_dataset(tmp_path / "input")
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    assert (
        run_command(
            "extract", "--data", data_dir, "--landing", landing_dir, "--run-date", FIRST
        )
        == 0
    )
    for _ in range(2):
        assert (
            run_command(
                "load",
                "--landing",
                landing_dir,
                "--warehouse",
                warehouse_dir,
                "--run-date",
                FIRST,
            )
            == 0
        )
    assert run_command("build", "--warehouse", warehouse_dir) == 0
    assert run_command("quarantine", "--warehouse", warehouse_dir) == 0
    assert run_command("check", "--warehouse", warehouse_dir) == 0
    messages_dir = write_dataset(
        tmp_path / "inbox", order_messages=messages(make_event("a", amount=0))
    )
    assert (
        run_command(
            "stream",
            "--messages",
            f"{messages_dir}/order_messages.parquet",
            "--warehouse",
            warehouse_dir,
        )
        == 0
    )
    assert run_command("check", "--warehouse", warehouse_dir) == 1
    assert run_command("unused", warehouse_dir) == 0
    unused_tables = [
        Path(line).parents[1].name for line in capsys.readouterr().out.splitlines()
    ]
    assert unused_tables == [
        "raw_customers",
        "raw_orders",
        "raw_products",
        "quality_report",
    ]


def test_data_dictionary_is_preserved_after_reload_and_rebuild(spark, awkward_dir):
    warehouse = build_scratch_warehouse(Dataset(spark, awkward_dir), TABLE_TO_LAYER)
    initial_entries = collect_sorted_rows(warehouse.dictionary(TABLE_TO_LAYER))
    warehouse.bronze.replace_table(
        "raw_orders", create_df(spark, RAW_ORDERS_SCHEMA, [order(1)])
    )
    build_models(warehouse)
    assert collect_sorted_rows(warehouse.dictionary(TABLE_TO_LAYER)) == initial_entries
    assert all(map(all, initial_entries)) and len(
        {row[4] for row in initial_entries}
    ) == len(TABLE_TO_LAYER)
    assert len({(row[1], row[5]) for row in initial_entries}) == len(initial_entries)
    assert (
        sum(
            row[1] != "streaming_orders" and row[2] != "loaded_at"
            for row in initial_entries
        )
        == 113
    )


def test_query_command_writes_result(spark, awkward_dir, tmp_path):
    assert (
        run_command(
            "query",
            "check_duplicate_orders",
            "--data",
            awkward_dir,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(1, 3)]


def test_incremental_and_streaming_commands_write_their_tables(spark, tmp_path):
    data_dir = write_valid_dataset(tmp_path / "input")
    landing_dir = tmp_path / "landing"
    tables_dir = tmp_path / "tables"
    messages_dir = write_dataset(
        tmp_path / "inbox", order_messages=messages(make_event("a"), make_event("a"))
    )
    warehouse_dir = tmp_path / "warehouse"
    commands = [
        (
            "daily",
            "--data",
            data_dir,
            "--landing",
            landing_dir,
            "--warehouse",
            warehouse_dir,
            "--run-date",
            FIRST,
        ),
        (
            "merge",
            "--data",
            data_dir,
            "--landing",
            landing_dir,
            "--warehouse",
            warehouse_dir,
            "--run-date",
            SECOND,
        ),
        ("erase", "--warehouse", warehouse_dir, "--cutoff", "2025-04-01"),
        ("extract", "--data", data_dir, "--landing", landing_dir, "--run-date", SECOND),
        (
            "backfill",
            "--landing",
            landing_dir,
            "--tables",
            tables_dir,
            "--run-date",
            SECOND,
        ),
        (
            "stream",
            "--messages",
            f"{messages_dir}/order_messages.parquet",
            "--warehouse",
            warehouse_dir,
        ),
        (
            "stream",
            "--job",
            "dedup",
            "--messages",
            f"{messages_dir}/order_messages.parquet",
            "--warehouse",
            warehouse_dir,
        ),
        ("replay", "--warehouse", warehouse_dir),
        ("follow", "--landing", landing_dir, "--tables", tables_dir),
        ("compact", "--warehouse", warehouse_dir, "--tables", tables_dir),
    ]
    assert [run_command(*command) for command in commands] == len(commands) * [0]
    assert collect_sorted_rows(
        VersionedTable(spark, f"{warehouse_dir}/gold/fct_orders").read(), "order_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        VersionedTable(spark, f"{tables_dir}/order_history").read(), "order_id"
    ) == [(2,)]
    assert collect_sorted_rows(
        VersionedTable(spark, f"{tables_dir}/order_events").read(), "order_id", "copies"
    ) == [("a", 2)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tables_dir}/landed_orders/orders"), "order_id"
    ) == [(1,), (2,)]
    assert (
        load_job("dedup", Warehouse(spark, str(warehouse_dir), new_namespaces()))
        .result()
        .count()
        == 1
    )
