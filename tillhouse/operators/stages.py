"""Materialization, caching, broadcast and repartitioning helpers that control recomputation and parallelism."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, octet_length, zeroifnull

from tillhouse.session import create_scratch_dir
from tillhouse.sources import files

# Below this many compressed bytes per task, shuffling the input costs more than parsing it.
_MIN_BYTES_PER_TASK = 96 * 1024

# A file of this size usually has several row groups, so Spark already splits it across tasks.
_SPLITTABLE_BYTES = 256 * 1024 * 1024

MAX_BROADCAST_BYTES = 256 * 1024 * 1024

# Approximate per-row overhead in a broadcast table, excluding column values.
_BROADCAST_ROW_BYTES = 64


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and read them back, so they are computed only once.

    The result survives executor loss and has no lineage. Unlike a Spark checkpoint it is columnar, and Spark
    knows its actual size when deciding whether to broadcast it. ``options`` are passed to the Parquet writer.
    """
    return _write_and_reload(rows, _new_stage_path(rows), **options)


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute the named aggregates over all rows in the same pass."""
    return _store_with_metrics(rows, materialize, metrics)


class CheckpointChain:
    """Checkpoints an iterative job in which each result is only needed by the next step.

    Each checkpoint is deleted once the next has been written, so at most two exist at a time.
    """

    def __init__(self) -> None:
        self._path: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but invalidate the DataFrame returned by the previous call."""
        path = _new_stage_path(rows)
        files.register_owned_dir(rows.sparkSession, path)
        materialized = _write_and_reload(rows, path)
        if self._path:
            files.remove_dir_if_owned(rows.sparkSession, self._path)
        self._path = path
        return materialized

    def store_and_measure(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`store`, but also compute the named aggregates over all rows in the same pass."""
        return _store_with_metrics(rows, self.store, metrics)


def broadcast_if_few(keys: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Materialize a narrow numeric DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    materialized, metrics = materialize_and_measure(keys, rows=count("*"))
    return broadcast(materialized) if metrics["rows"] <= max_rows else materialized


def broadcast_if_small(rows: DataFrame, unused: Collection[str] = ()) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if their estimated size is at most ``MAX_BROADCAST_BYTES``.

    The estimate assumes numeric and string columns. It excludes those ``unused`` after the join, as Spark prunes them.
    """
    used_dtypes = rows.drop(*unused).dtypes
    string_sizes = (
        zeroifnull(octet_length(name))
        for name, dtype in used_dtypes
        if dtype == "string"
    )
    row_bytes = sum(
        string_sizes, lit(_BROADCAST_ROW_BYTES + 8 * len(used_dtypes)).cast("long")
    )
    materialized, metrics = materialize_and_measure(
        rows, size=zeroifnull(F.sum(row_bytes))
    )
    return (
        broadcast(materialized)
        if metrics["size"] <= MAX_BROADCAST_BYTES
        else materialized
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def kept_in_place(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but persist to disk only, leaving executor memory free for joins.

    The cache is populated eagerly, since only then does Spark know and preserve its partitioning and sort order.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the column's full expression at every
    reference. For parsed JSON this inflates the plan and repeats the parsing.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for shuffles that adaptive execution must not coalesce."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_scan_partitions(rows: DataFrame) -> int | None:
    """Return a partition count for a scan of a few small files, or None if no repartitioning is needed."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    paths = rows.inputFiles()
    if 2 * len(paths) >= cores:
        return None
    total_bytes = sum(files.size_in_bytes(spark, unquote(path)) for path in paths)
    num_partitions = min(cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        num_partitions
        if num_partitions > 2 * len(paths)
        and total_bytes < len(paths) * _SPLITTABLE_BYTES
        else None
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files to parallelize expensive per-row work. Large input is not shuffled."""
    num_partitions = choose_scan_partitions(rows)
    return rows.repartition(num_partitions) if num_partitions else rows


def _new_stage_path(rows: DataFrame) -> str:
    return f"{create_scratch_dir(rows.sparkSession, 'stage')}/rows"


def _write_and_reload(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _store_with_metrics(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame],
    metrics: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    materialized = store(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get
