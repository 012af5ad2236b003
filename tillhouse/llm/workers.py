"""Prepare a Spark session for operators that run Python on the executors."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillhouse.llm.arrays import CHUNK_BYTES
from tillhouse.session import configure_session, create_scratch_dir
from tillhouse.sources import files

# Row sizes vary by orders of magnitude, so only a byte limit can bound a Python worker's memory.
# Spark ends a batch after the row that exceeds the limit, so the limit is set slightly below the chunk size.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = CHUNK_BYTES * 15 // 16

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def prepare(spark: SparkSession) -> SparkSession:
    """Configure the session and ship this package to the executors, so they do not need it installed."""
    configure_session(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext not in _contexts_with_package and package_dir.is_dir():
        archive_path = (
            f"{create_scratch_dir(spark, 'code')}/{package_dir.name}-sources.zip"
        )
        files.write_bytes_atomic(spark, archive_path, _zip_package(package_dir))
        spark.sparkContext.addPyFile(files.qualify_path(spark, archive_path))
        _contexts_with_package.add(spark.sparkContext)
    return spark


def release_memory() -> None:
    """Return unused memory to the OS. Spark reuses workers, so each allocator would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _zip_package(package_dir: Path) -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
