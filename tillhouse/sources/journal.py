"""A durable commit log of sequentially numbered JSON files. The latest entry holds the current state."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.sources import files


class CommitLog:
    """A log of immutable, atomically written entries. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._spark = spark
        self._folder = log_dir
        file_names = files.list_dir(spark, log_dir)
        self._seen = int(file_names[-1].removesuffix(".json")) if file_names else 0

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or ``None`` if the log is empty."""
        version = self._newest_number()
        return (
            json.loads(files.read_text(self._spark, self._path(version)))
            if version
            else None
        )

    def add(self, entry: dict[str, Any]) -> None:
        """Append ``entry`` to the log."""
        files.write_text_atomic(
            self._spark, self._path(self._newest_number() + 1), json.dumps(entry)
        )

    def _newest_number(self) -> int:
        while files.exists(self._spark, self._path(self._seen + 1)):
            self._seen += 1
        return self._seen

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
