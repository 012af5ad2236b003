"""Tests for atomic table writes, warehouse namespaces and the shared scratch directory."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests.support import day, create_df, collect_sorted_rows
from tillhouse.operators.stages import (
    CheckpointChain,
    materialize,
    choose_scan_partitions,
)
from tillhouse.session import settings
from tillhouse.sources.tables import DatePartitioning, MergingTable, VersionedTable
from tillhouse.sources.warehouse import Warehouse, resolve_namespace

SCHEMA = "day date, n bigint"
MONDAY = day("2026-01-05")
TUESDAY = day("2026-01-06")


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "a table"), SCHEMA, DatePartitioning("day")
    )


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, table):
    assert collect_sorted_rows(table.read()) == []
    table.replace(create_df(spark, SCHEMA, [(MONDAY, 1), (None, 2)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", col("n") + 10))
    assert collect_sorted_rows(snapshot_df) == [(None, 2), (MONDAY, 1)]
    assert collect_sorted_rows(VersionedTable(spark, table.path).read()) == [
        (None, 12),
        (MONDAY, 11),
    ]
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, SCHEMA, [(MONDAY, 1)]))
    with pytest.raises(Exception, match="halfway"):
        table.replace_partitions(
            table.read().withColumn("n", raise_error("halfway").cast("long")), [MONDAY]
        )
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1)]


def test_partitions_are_overwritten_and_read_independently(spark, table):
    table.replace(create_df(spark, SCHEMA, [(MONDAY, 1), (TUESDAY, 2), (None, 3)]))
    table.replace_partitions(create_df(spark, SCHEMA, [(TUESDAY, 4)]), [TUESDAY, None])
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 4)]
    assert collect_sorted_rows(table.read([TUESDAY, None])) == [(TUESDAY, 4)]


def test_upsert_is_idempotent_across_batch_replays_and_compaction(spark, table):
    totals_table = MergingTable(
        table, lambda df: df.groupBy("day").agg(F.sum("n").alias("n")), max_folders=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        totals_table.upsert(
            create_df(spark, SCHEMA, [(MONDAY, 1), (MONDAY, 10)]), batch_id
        )
    assert collect_sorted_rows(totals_table.read()) == [(MONDAY, 44)]
    assert len(table.folders()[MONDAY]) <= 2


def test_compaction_skips_directory_larger_than_later_appends(spark, table):
    table.replace(
        create_df(spark, SCHEMA, [(TUESDAY, 0), *((MONDAY, n) for n in range(5000))])
    )
    dirs_before = table.folders()
    for batch_id in range(3):
        table.append(create_df(spark, SCHEMA, [(MONDAY, -batch_id)]), batch_id)
    table.compact(max_folders=3)
    dirs_after = table.folders()
    assert (
        dirs_after[TUESDAY] == dirs_before[TUESDAY]
        and dirs_after[MONDAY][:-1] == dirs_before[MONDAY]
    )
    assert table.read().count() == 5004 and collect_sorted_rows(
        table.last_appended()
    ) == [(MONDAY, -2)]
    assert len(table.unused_folders()) == 2


def test_namespace_resolves_to_configured_name_or_default(spark, tmp_path):
    assert [resolve_namespace(name, "main") for name in (" shop_gold ", None, " ")] == [
        "shop_gold",
        "main",
        "main",
    ]
    warehouse = Warehouse(
        spark, str(tmp_path), {"gold": " marts"}, default_namespace="main"
    )
    assert [layer.namespace for layer in warehouse.layers.values()] == [
        "main",
        "main",
        "marts",
    ]


def test_replace_table_allows_schema_change(spark, warehouse):
    warehouse.gold.replace_table("numbers", spark.range(3))
    assert (
        warehouse.gold.replace_table(
            "numbers", spark.range(1).selectExpr("'one' AS name")
        )
        == 1
    )
    assert collect_sorted_rows(warehouse.gold.table("numbers")) == [("one",)]


def test_materialize_writes_to_cluster_checkpoint_directory(spark, tmp_path):
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
    ):
        materialized_df = materialize(spark.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_only_scans_of_few_small_files_are_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    random_table = pa.table(
        {"n": np.random.default_rng(1).integers(0, 2**62, 2**15 * parallelism)}
    )
    for file_index in range(parallelism):
        pq.write_table(random_table, tmp_path / f"{file_index}.parquet")
    assert [
        choose_scan_partitions(spark.read.parquet(str(path)))
        for path in (tmp_path / "0.parquet", tmp_path)
    ] == [parallelism, None]


def test_partition_pruning_applies_across_writes(spark, table, capsys):
    table.replace(create_df(spark, SCHEMA, [(MONDAY, 1), (None, 2)]))
    table.replace_partitions(create_df(spark, SCHEMA, [(TUESDAY, 3)]), [TUESDAY])
    tuesday_df = VersionedTable(spark, table.path).read().filter(col("day") == TUESDAY)
    tuesday_df.explain()
    assert re.search(
        r"PartitionFilters: \[isnotnull\(day.*= 2026-01-06", capsys.readouterr().out
    )
    assert collect_sorted_rows(tuesday_df) == [(TUESDAY, 3)]


def test_purge_only_removes_directories_written_by_current_application(spark, table):
    for n in range(2):
        table.replace(create_df(spark, SCHEMA, [(MONDAY, n)]))
    other_app_dir = Path(table.path, "data", "write_id=earlier")
    other_app_dir.mkdir()
    assert table.purge() == table.unused_folders() == [str(other_app_dir)]
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1)]


def test_checkpoint_is_deleted_only_after_next_write_succeeds(spark):
    checkpoints = CheckpointChain()
    first_df = checkpoints.store(spark.range(3))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    with pytest.raises(Exception, match="halfway"):
        checkpoints.store(
            first_df.select(raise_error("halfway").cast("long").alias("id"))
        )
    assert first_file.exists()
    second_df, metrics = checkpoints.store_and_measure(
        first_df.filter("id > 0"), total=F.sum("id")
    )
    assert collect_sorted_rows(second_df) == [(1,), (2,)] and metrics == {"total": 3}
    assert not first_file.exists()
