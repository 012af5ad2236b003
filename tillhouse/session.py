"""Spark session configuration and the shared scratch directory for intermediate job data."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillhouse.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# Required for correctness: dates use UTC, overflow raises an error, and timestamps keep microsecond precision.
REQUIRED_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Performance tuning only, so values set by the cluster or the caller take precedence.
DEFAULT_SPARK_CONF = {
    # Always split a skewed join partition as soon as it exceeds the target task size.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Small shuffles often feed expensive per-row work, so avoid coalescing them into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # JVM case mappings also follow Unicode, and save each executor seconds of loading ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static performance settings, which cannot be changed after the session starts.
STARTUP_SPARK_CONF = {
    # A build and its checks generate several hundred classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of each column operation takes longer than the operation itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def build_session(app_name: str = "tillhouse") -> SparkSession:
    """Get or create a configured session. The master and resource settings come from ``spark-submit``."""
    return configure_session(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SPARK_CONF)
        .getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session and return it."""
    defaults = DEFAULT_SPARK_CONF | _get_task_size_conf(spark)
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (missing_conf | REQUIRED_SPARK_CONF).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    scratch_dir = f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"
    files.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch, so a stream checkpoints regularly while processing a backlog."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, raising the first failure after all have finished."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_jobs_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument jobs concurrently. See :func:`map_concurrently` for error handling."""
    return map_concurrently(spark, lambda job: job(), jobs)


def _get_task_size_conf(spark: SparkSession) -> dict[str, str]:
    """Return shuffle settings for a few small tasks in local mode, or several waves of larger tasks on a cluster."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions, partition_size = (
        (cores, "8m") if _is_local_mode(spark) else (max(200, 4 * cores), "64m")
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_size,
    }


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not _is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
