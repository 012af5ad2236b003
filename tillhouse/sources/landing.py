"""The landing zone: raw JSON records, with one ``<entity>/<YYYY-MM-DD>`` directory per run date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring_index, to_date

from tillhouse.functions import json_values, scalars
from tillhouse.session import batch_bytes, create_scratch_dir
from tillhouse.sources import files


class LandingZone:
    """Reads and writes raw records. Each record is a JSON string in the ``record`` column.

    ``compression``, such as ``gzip``, applies to new files. Reads handle both compressed and uncompressed files.
    """

    def __init__(
        self, spark: SparkSession, root: str, compression: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._compression = compression

    @classmethod
    def scratch(
        cls, spark: SparkSession, compression: str | None = None
    ) -> LandingZone:
        """Create an empty landing zone that is deleted when the application exits."""
        return cls(spark, create_scratch_dir(spark, "landing"), compression)

    def folder(self, entity: str, run_date: date) -> str:
        """Return the directory for an entity and run date."""
        return f"{self.root}/{entity}/{run_date.isoformat()}"

    def write(self, entity: str, run_date: date, records_df: DataFrame) -> None:
        """Overwrite the run date's directory. Writes JSON Lines so that uncompressed files are splittable."""
        records_df.select("record").write.mode("overwrite").text(
            self.folder(entity, run_date), self._compression
        )

    def read(self, entity: str, *run_dates: date) -> DataFrame:
        """Read the records for the given run dates, adding a ``run_date`` column.

        Also supports directories where an external tool has written a single JSON array, ``<entity>.json``.
        These files are not splittable, so the format is only suitable for small loads.
        """
        run_dirs = [self.folder(entity, run_date) for run_date in run_dates]
        array_dirs = [
            path
            for path in run_dirs
            if files.exists(self.spark, f"{path}/{entity}.json")
        ]
        records_df = _with_run_date(
            self.spark.read.text([path for path in run_dirs if path not in array_dirs])
        )
        if not array_dirs:
            return records_df
        arrays_df = self.spark.read.text(
            [f"{path}/{entity}.json" for path in array_dirs], wholetext=True
        )
        return records_df.union(_explode_json_arrays(_with_run_date(arrays_df)))

    def stream(self, entity: str) -> DataFrame:
        """Stream the records for all run dates as files arrive, adding a ``run_date`` column."""
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", batch_bytes(self.spark)
        )
        return _with_run_date(reader.text(f"{self.root}/{entity}/????-??-??"))


def _with_run_date(text_df: DataFrame) -> DataFrame:
    dir_name = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    return text_df.select(
        to_date(dir_name).alias("run_date"), col("value").alias("record")
    )


def _explode_json_arrays(arrays_df: DataFrame) -> DataFrame:
    error_message = "the delivered file is no JSON array, run date"
    records_expr = scalars.require_converted(
        json_values.extract_objects("record"), "string(run_date)", error_message
    )
    return (
        arrays_df.withColumn(
            "record", expr(json_values.protect_number_literals("record"))
        )
        .selectExpr("run_date", f"explode({records_expr}) AS record")
        .filter("record IS NOT NULL")
        .withColumn("record", expr(json_values.restore_number_literals("record")))
    )
