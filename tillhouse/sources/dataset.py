"""A directory of the shop's input tables, each stored as ``<name>.parquet`` (a file or a directory)."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.session import configure_session


class Dataset:
    """Reads input tables from a directory with their declared schemas, using a configured session."""

    def __init__(self, spark: SparkSession, input_dir: str) -> None:
        self.spark = configure_session(spark)
        self.folder = str(input_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the full table with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def run_dates(self, *response_tables: str) -> list[date]:
        """Return the distinct run dates across the given response tables, in ascending order."""
        dates_df = reduce(
            DataFrame.union,
            (self.table(name).select("run_date") for name in response_tables),
        )
        return sorted(row.run_date for row in dates_df.distinct().collect())
