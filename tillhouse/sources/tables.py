"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failed job would lose the table, and a job could
not read the table it is overwriting. Instead, each change is written to a new directory, then committed
with a single commit log entry that lists the data directories of the new table version.

A replayed micro-batch is written again but not committed again. The write is still needed because a
stream only commits its state after all rows of the batch have been consumed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from tillhouse.functions.sql_text import identifier
from tillhouse.session import batch_bytes
from tillhouse.sources import files
from tillhouse.sources.journal import CommitLog

Partition = date | None
Merge = Callable[[DataFrame], DataFrame]

MAX_DATA_DIRS = 32

# For large, frequently written tables. Parquet v2 uses delta encoding, which stores sequential IDs compactly.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Spark's directory name for null partition values. Unpartitioned tables store all rows under this key.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatePartitioning:
    """Partitions a table into ``<column>=<date>`` directories, enabling partition pruning on that column.

    If the table lacks the column, the SQL expression ``derived_from`` computes it, and only ``read`` can prune.
    ``gather`` rebalances rows by date before writing to avoid small files. Single-date writes do not need it.
    """

    column: str
    derived_from: str | None = None
    gather: bool = True

    @property
    def expression(self) -> str:
        return self.derived_from or self.column

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in ``df``. The result is small, with at most one per date."""
        return {row[0] for row in df.selectExpr(self.expression).distinct().collect()}

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df``."""
        return df.withColumn(self.column, expr(self.expression))


@dataclass
class _Version:
    schema: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_batch_id: int = -1
    last_batch_folders: list[str] = field(default_factory=list)


class VersionedTable:
    """A table with atomic commits and immutable data files.

    With ``schema``, the table reads as empty before its first write. ``dense`` trades CPU for smaller files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partitioning: DatePartitioning | None = None,
        dense: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema
        self._partitioning = partitioning
        self._options = COMPACT_PARQUET_OPTIONS if dense else {}
        self._journal = CommitLog(spark, f"{self.path}/versions")

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later commits do not affect the result."""
        version = self._current()
        keys = (
            version.folders
            if partitions is None
            else {_key(partition) for partition in partitions}
        )
        return self._scan(
            version,
            [data_dir for key in keys for data_dir in version.folders.get(key, ())],
        )

    def last_appended(self) -> DataFrame:
        """Read the most recently appended batch."""
        version = self._current()
        return self._scan(version, version.last_batch_folders)

    def folders(self) -> dict[Partition, list[str]]:
        """Return the current data directories for each partition."""
        return {
            None if key == _NULL_PARTITION else date.fromisoformat(key): [
                f"{self.path}/{path}" for path in dirs
            ]
            for key, dirs in self._current().folders.items()
        }

    def is_empty(self) -> bool:
        """Return whether the current version has no data files."""
        return not self._current().folders

    def size_in_bytes(self) -> int:
        """Return the total size of the current version's files."""
        return sum(
            files.size_in_bytes(self.spark, path)
            for dirs in self.folders().values()
            for path in dirs
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by superseded versions and failed writes, for external cleanup."""
        version = self._current()
        referenced_dirs = {
            path.split("/")[1]
            for path in chain(version.last_batch_folders, *version.folders.values())
        }
        all_dirs = files.list_dir(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in all_dirs
            if name not in referenced_dirs
        ]

    def purge(self) -> list[str]:
        """Delete the :meth:`unused_folders` owned by this application and return the remaining ones."""
        return [
            path
            for path in self.unused_folders()
            if not files.remove_dir_if_owned(self.spark, path)
        ]

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the entire table."""
        self.prepare_replacement(df)()

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        self._journal.add(asdict(_Version(self._current().schema)))

    def prepare_replacement(self, df: DataFrame) -> Callable[[], None]:
        """Stage a full overwrite and return a callback that commits it."""
        new_dirs = self._write(df)
        return lambda: self._commit(self._current(), df, {}, new_dirs)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        kept: DataFrame | None = None,
    ) -> None:
        """Drop the given partitions and append ``df``, reusing the files of all other partitions.

        ``kept`` holds rows to retain from the dropped partitions. They are already clustered by partition,
        so they skip the shuffle that rebalances the new rows.
        """
        new_dirs = self._write(df, kept)
        version = self._current()
        dropped_keys = {_key(partition) for partition in partitions}
        retained_dirs = {
            key: dirs
            for key, dirs in version.folders.items()
            if key not in dropped_keys
        }
        self._commit(version, df, retained_dirs, new_dirs)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping the commit if ``batch_id`` was already committed."""
        new_dirs = self._write(df)
        version = self._current()
        if batch_id > version.last_batch_id:
            version.last_batch_id, version.last_batch_folders = batch_id, list(
                new_dirs.values()
            )
            self._commit(version, df, version.folders, new_dirs)

    def compact(
        self, merge: Merge = lambda df: df, max_folders: int = MAX_DATA_DIRS
    ) -> None:
        """Compact recent data directories into one for each partition that has more than ``max_folders``."""
        version = self._current()
        fragmented_partitions = (
            dirs for dirs in version.folders.values() if len(dirs) > max_folders
        )
        dirs_to_compact = [
            path for dirs in fragmented_partitions for path in self._worth_merging(dirs)
        ]
        if dirs_to_compact:
            merged_df = merge(self._scan(version, dirs_to_compact))
            retained = {
                key: [d for d in dirs if d not in dirs_to_compact]
                for key, dirs in version.folders.items()
            }
            self._commit(version, merged_df, retained, self._write(merged_df))

    def _worth_merging(self, data_dirs: list[str]) -> list[str]:
        """Select directories to compact, skipping old ones larger than all newer ones combined to limit rewrites."""
        sizes = [
            files.size_in_bytes(self.spark, f"{self.path}/{data_dir}")
            for data_dir in data_dirs
        ]
        start_index = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            -2,
        )
        return data_dirs[start_index:]

    def _write(self, df: DataFrame, kept: DataFrame | None = None) -> dict[str, str]:
        data_dir = f"data/write_id=w{uuid4().hex}"
        path = f"{self.path}/{data_dir}"
        partitioning = self._partitioning
        files.register_owned_dir(self.spark, path)
        if partitioning is None:
            (df if kept is None else df.unionByName(kept)).write.options(
                **self._options
            ).parquet(path)
            return {_NULL_PARTITION: data_dir}
        output_df = partitioning.labelled(df)
        if partitioning.gather:
            output_df = output_df.hint("rebalance", partitioning.column)
        if kept is not None:
            output_df = output_df.unionByName(partitioning.labelled(kept))
        output_df.write.options(**self._options).partitionBy(
            partitioning.column
        ).parquet(path)
        return {
            name.partition("=")[2]: f"{data_dir}/{name}"
            for name in files.list_dir(self.spark, path)
        }

    def _commit(
        self,
        version: _Version,
        df: DataFrame,
        retained: dict[str, list[str]],
        added: dict[str, str],
    ) -> None:
        version.schema = df.schema.toNullable().toDDL()
        version.folders = retained | {
            key: [*retained.get(key, ()), data_dir] for key, data_dir in added.items()
        }
        self._journal.add(asdict(version))

    def _scan(self, version: _Version, data_dirs: list[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        reader = self.spark.read.schema(version.schema)
        paths = [f"{self.path}/{data_dir}" for data_dir in data_dirs]
        if not paths:
            return reader.parquet()
        columns = [
            identifier(name) for name in StructType.fromDDL(version.schema).names
        ]
        return (
            reader.option("basePath", f"{self.path}/data")
            .parquet(*paths)
            .select(columns)
        )

    def _current(self) -> _Version:
        entry = self._journal.latest()
        return _Version(**entry) if entry else _Version(self._schema)


class AppendOnlyTable:
    """A plain Parquet sink that writes each non-empty micro-batch to its own subdirectory, atomically and exactly once.

    With ``by_day``, a batch goes to the partition of its earliest date, which must be the same on replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by_day: DatePartitioning | None = None,
    ) -> None:
        self._spark = spark
        self.path = path
        self.schema = schema
        self._by_day = by_day
        files.ensure_dir(spark, path)

    def append(self, df: DataFrame, batch_id: int) -> int:
        """Idempotently append the active query's micro-batch and return its row count."""
        # A query that loses its checkpoint restarts batch IDs at 0, but gets a new query ID.
        query_id = self._spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        name = f"batch={batch_id:010d}-{query_id}"
        day_expr = self._by_day.expression if self._by_day else "date(NULL)"
        staging_dir = files.make_staging_path(f"{self.path}/{name}")
        observation = Observation()
        files.register_owned_dir(self._spark, staging_dir)
        df.observe(
            observation, count("*").alias("rows"), F.min(expr(day_expr)).alias("day")
        ).write.parquet(staging_dir)
        metrics = observation.get
        parent_dir = (
            f"{self.path}/{self._by_day.column}={_key(metrics['day'])}"
            if self._by_day
            else self.path
        )
        if metrics["rows"] and not files.exists(self._spark, f"{parent_dir}/{name}"):
            files.ensure_dir(self._spark, parent_dir)
            files.publish(self._spark, staging_dir, f"{parent_dir}/{name}")
        else:
            files.remove_dir_if_owned(self._spark, staging_dir)
        return metrics["rows"]

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_by_day(self) -> DataFrame:
        """Read the table with its date partition column, enabling partition pruning. Requires ``by_day``."""
        return (
            self._spark.read.schema(f"{self.schema}, {self._by_day.column} date")
            .parquet(self.path)
            .drop("batch")
        )

    def follow(self) -> DataFrame:
        """Read the table as a stream, picking up batches as they are committed."""
        reader = self._spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_bytes(self._spark)
        )
        return reader.parquet(self.path, recursiveFileLookup=True)


class MergingTable:
    """A merge-on-read table with one row per key, for streaming upserts without a full rewrite per batch.

    ``merge`` reduces rows to one per key and must be safe to reapply to its own output, like a sum or
    last-write-wins. Each batch is merged and appended, and reads merge the accumulated batches. A partition
    is compacted once it has more than ``max_folders`` data directories.
    """

    def __init__(
        self, table: VersionedTable, merge: Merge, max_folders: int = MAX_DATA_DIRS
    ) -> None:
        self._table = table
        self._merge = merge
        self._max_folders = max_folders

    def seed(self, df: DataFrame) -> None:
        """Load initial rows if the table has no data files."""
        if self._table.is_empty():
            self._table.replace(self._merge(df))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a micro-batch, then compact the table if needed."""
        self._table.append(self._merge(df), batch_id)
        self._table.compact(self._merge, self._max_folders)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Return the current row for each key."""
        return self._merge(self._table.read(partitions))

    def read_matching(
        self, keys_df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, filtering out other keys before merging."""
        return self._merge(
            self._table.read(partitions).join(keys_df, keys_df.columns, "left_semi")
        )

    def last_upserted(self) -> DataFrame:
        """Return the most recently upserted batch, with one row per key in that batch."""
        return self._table.last_appended()


def find_unreferenced_dirs(
    spark: SparkSession, root: str, max_depth: int = 4
) -> list[str]:
    """List the unreferenced directories of all versioned tables up to ``max_depth`` levels below ``root``."""
    patterns = (
        f"{root.rstrip('/')}{'/*' * level}/versions" for level in range(max_depth + 1)
    )
    paths = sorted(
        path.removesuffix("/versions")
        for pattern in patterns
        for path in files.glob_paths(spark, pattern)
    )
    return [
        data_dir
        for path in paths
        for data_dir in VersionedTable(spark, path).unused_folders()
    ]


def _key(partition: Partition) -> str:
    return partition.isoformat() if partition else _NULL_PARTITION
