"""Test that erasure matches a rebuild, purges stored PII, and is resumable and idempotent. All data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    customer,
    day,
    item,
    utc_timestamp,
    order,
    make_responses,
    collect_sorted_rows,
    write_dataset,
)
from tillhouse.incremental.daily import DailyMerge
from tillhouse.plans.build import build_models
from tillhouse.plans.erasure import erase_inactive_customers
from tillhouse.quality.rejects import quarantine_rejects
from tillhouse.schemas import BRONZE_SCHEMAS
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import LAYER_TABLES

CUTOFF = utc_timestamp("2025-04-01")


def test_erasure_resumes_after_interruption_and_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    def collect_gold_rows():
        return [
            collect_sorted_rows(warehouse.table(name).drop("loaded_at"))
            for name in LAYER_TABLES["gold"]
        ]

    def list_parquet_files():
        return sorted(Path(tmp_path, "warehouse").rglob("*.parquet"))

    def raise_interrupted(*_):
        raise InterruptedError

    profiles = [
        *2 * [customer("1", city="Secretville", registered_at="2024-01-01")],
        customer("3"),
        customer(None),
    ]
    profiles += [
        customer(active_id, city="Kept", registered_at="2024-01-01")
        for active_id in ("2", "4")
    ]
    tables = {
        "raw_customers": profiles,
        "raw_orders": [
            order(1, 1, "2025-03-31T23:59:59", [item(1)]),
            order(None, 2, "2025-04-01"),
        ],
        "streaming_orders": [
            ("a", "4", "1", 1.0, None, None, utc_timestamp("2026-01-01"))
        ],
    }
    dataset = Dataset(spark, write_dataset(tmp_path / "input", **tables))
    for name in BRONZE_SCHEMAS:
        warehouse.bronze.replace_table(name, dataset.table(name))
    build_models(warehouse)
    quarantine_rejects(warehouse)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.bronze, "replace_table", raise_interrupted)
        erase_inactive_customers(warehouse, CUTOFF)
    result = erase_inactive_customers(warehouse, CUTOFF)
    assert (
        collect_sorted_rows(result.customers.filter("erased"), "customer_id")
        == [("1",)]
        and result.folders_to_delete == []
    )
    assert collect_sorted_rows(warehouse.table("raw_customers"), "customer_id") == [
        (None,),
        ("2",),
        ("3",),
        ("4",),
    ]
    assert not any(
        "Secretville" in str(pq.read_table(file).to_pylist())
        for file in list_parquet_files()
    )
    files_after_erasure = list_parquet_files()
    rows_after_erasure = collect_gold_rows()
    erase_inactive_customers(warehouse, CUTOFF)
    assert list_parquet_files() == files_after_erasure
    build_models(warehouse)
    assert collect_gold_rows() == rows_after_erasure


def test_merged_orders_count_as_activity_and_next_merge_does_not_restore_erased_customers(
    spark, warehouse, zone, tmp_path
):
    inactive_customer = {
        "login": {"uuid": "3"},
        "email": "secret@shop.example",
        "registered": {"date": "2024-01-01T00:00:00Z"},
    }
    tables = {
        "raw_customers": [
            customer(customer_id, registered_at="2024-01-01")
            for customer_id in ("1", "2")
        ],
        "order_responses": make_responses(
            "carts", ("2026-04-02", [{"id": 1, "userId": 2, "date": "2026-04-01"}])
        ),
        "customer_responses": make_responses(
            "results", ("2026-04-02", [inactive_customer])
        ),
    }
    dataset = Dataset(spark, write_dataset(tmp_path / "input", **tables))
    for name in BRONZE_SCHEMAS:
        warehouse.bronze.replace_table(name, dataset.table(name))
    build_models(warehouse, LAYER_TABLES["silver"])
    merge = DailyMerge(dataset, zone, warehouse)
    merge.run(day("2026-04-02"))
    result = erase_inactive_customers(warehouse, CUTOFF)
    assert collect_sorted_rows(result.customers.filter("erased"), "customer_id") == [
        ("1",),
        ("3",),
    ]
    merge.run(day("2026-04-03"))
    assert collect_sorted_rows(warehouse.table("dim_customers"), "customer_id") == [
        ("2",)
    ]
    file_contents = (
        pq.ParquetFile(file).read().to_pylist()
        for file in Path(tmp_path, "warehouse").rglob("*.parquet")
    )
    assert not any("secret@" in str(rows) for rows in file_contents)
