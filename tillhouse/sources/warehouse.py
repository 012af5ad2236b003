"""The warehouse: bronze, silver and gold layers, each with a directory and a namespace in Spark's catalog."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tillhouse import descriptions
from tillhouse.functions.sql_text import identifier, literal, literal_table
from tillhouse.schemas import BRONZE_SCHEMAS
from tillhouse.session import configure_session, create_scratch_dir
from tillhouse.sources import files
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.tables import VersionedTable

LAYER_TABLES = {
    "bronze": tuple(BRONZE_SCHEMAS),
    "silver": ("stg_orders", "stg_products", "stg_customers", "int_order_items"),
    "gold": ("dim_customers", "dim_products", "fct_orders", "mart_revenue_by_category"),
}
TABLE_TO_LAYER = {
    table: layer for layer, tables in LAYER_TABLES.items() for table in tables
}

_DATA_DICTIONARY_SCHEMA = (
    "layer string, table_name string, column_name string, data_type string, "
    "table_description string, column_description string"
)


def resolve_namespace(namespace: str | None, default: str) -> str:
    """Return ``namespace`` with surrounding whitespace trimmed, or ``default`` if it is unset or blank."""
    return (namespace or "").strip() or default


class Layer:
    """Manages the tables and views of one layer. All tables are external, so the catalog never deletes data files."""

    def __init__(self, spark: SparkSession, namespace: str, root: str) -> None:
        self.spark = spark
        self.namespace = namespace
        self.root = root

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified SQL identifier of a table or view."""
        return f"{identifier(self.namespace)}.{identifier(name)}"

    def folder(self, name: str) -> str:
        """Return the table's storage directory."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(name))

    def publish_view(self, name: str, columns: Iterable[str], query: str) -> None:
        """Create or replace a view with catalog comments. ``columns`` names the output columns of ``query``."""
        self._create_namespace()
        columns_ddl = ", ".join(
            identifier(column) + _build_comment_clause(name, column)
            for column in columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} ({columns_ddl}){_build_comment_clause(name)} AS {query}"
        )

    def replace_table(self, name: str, df: DataFrame) -> int:
        """Overwrite a table and return its new row count. A failed write leaves the table unchanged."""
        return self.prepare_table(name, df)()

    def prepare_table(self, name: str, df: DataFrame) -> Callable[[], int]:
        """Stage a table overwrite and return a callback that publishes it and returns the row count."""
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        commit = VersionedTable(
            self.spark, self.folder(name), dense=True
        ).prepare_replacement(observed_df)

        def publish() -> int:
            commit()
            self.attach_stored(name)
            return observation.get["rows"]

        return publish

    def attach_stored(self, name: str) -> None:
        """Point the catalog at the latest committed version of a table, if there is one."""
        versioned_table = VersionedTable(self.spark, self.folder(name))
        for data_dir in versioned_table.folders().get(None, ()):
            self.attach(name, data_dir, versioned_table.read().schema.toDDL())

    def stored_names(self) -> list[str]:
        """List the names of the layer's table directories."""
        return files.list_dir(self.spark, self.root)

    def create_if_missing(self, name: str, path: str, schema: str) -> None:
        """Create a table at ``path`` if it does not exist. An existing table must already have that location."""
        if not self.has(name):
            files.ensure_dir(self.spark, path)
            self.attach(name, path, schema)
            return
        location_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).filter("col_name = 'Location'")
        location = location_df.first().data_type
        if location != files.qualify_path(self.spark, path):
            raise ValueError(
                f"{self.qualified(name)} lies in {location}, not in {path}"
            )

    def attach(self, name: str, path: str, schema: str) -> None:
        """Register all Parquet files at or under ``path`` as an external table, with table and column comments."""
        fields = [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(schema)
        ]
        table = self.qualified(name)
        location = literal(files.qualify_path(self.spark, path))
        if self.has(name):
            if self.table(name).dtypes == fields:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
                return
            self._forget(name)
        self._create_namespace()
        columns_ddl = ", ".join(
            f"{identifier(col)} {dtype}{_build_comment_clause(name, col)}"
            for col, dtype in fields
        )
        storage_clause = (
            f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {location}"
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) {storage_clause}{_build_comment_clause(name)}"
        )

    def _forget(self, name: str) -> None:
        table = self.qualified(name)
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} exists with other columns and is not an external table"
            )
        self.spark.sql(f"DROP TABLE {table}")

    def _create_namespace(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.namespace)} LOCATION {literal(self.root)}"
        )


class Warehouse:
    """The bronze, silver and gold layers under one root directory.

    ``namespaces`` maps layers to namespaces; unmapped layers fall back to ``default_namespace``.
    If ``namespaces`` is omitted, each namespace is named after its layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespaces: Mapping[str, str | None] | None = None,
        default_namespace: str = "default",
    ) -> None:
        self.spark = configure_session(spark)
        self.root = files.qualify_path(spark, root)
        configured = (
            {layer: layer for layer in LAYER_TABLES}
            if namespaces is None
            else namespaces
        )
        self.layers = {
            layer: Layer(
                spark,
                resolve_namespace(configured.get(layer), default_namespace),
                f"{self.root}/{layer}",
            )
            for layer in LAYER_TABLES
        }
        self.bronze, self.silver, self.gold = self.layers.values()

    @classmethod
    def scratch(cls, dataset: Dataset, *bronze_tables: str) -> Warehouse:
        """Create a warehouse that is deleted on exit, with the given ``dataset`` tables registered in bronze."""
        suffix = uuid4().hex[:12]
        namespaces = {layer: f"{layer}_{suffix}" for layer in LAYER_TABLES}
        warehouse = cls(
            dataset.spark, create_scratch_dir(dataset.spark, "warehouse"), namespaces
        )
        for name in bronze_tables:
            warehouse.bronze.attach(name, dataset.path(name), BRONZE_SCHEMAS[name])
        return warehouse

    def layer_of(self, name: str) -> Layer:
        """Return the layer that contains a bronze table or model."""
        return self.layers[TABLE_TO_LAYER[name]]

    def table(self, name: str) -> DataFrame:
        """Read a bronze table or a published model."""
        return self.layer_of(name).table(name)

    def dictionary(self, names: Iterable[str]) -> DataFrame:
        """Build a data dictionary for the given tables and views: one row per column, with its type and comments."""
        rows = []
        for name in names:
            catalog_table = self.spark.catalog.getTable(
                self.layer_of(name).qualified(name)
            )
            for field in self.table(name).schema:
                dtype = field.dataType.simpleString()
                column_comment = field.metadata.get("comment")
                rows.append(
                    (
                        TABLE_TO_LAYER[name],
                        name,
                        field.name,
                        dtype,
                        catalog_table.description,
                        column_comment,
                    )
                )
        return literal_table(self.spark, _DATA_DICTIONARY_SCHEMA, rows)


def _build_comment_clause(table: str, column: str | None = None) -> str:
    description = (
        descriptions.column_description(table, column)
        if column
        else descriptions.TABLES.get(table)
    )
    return f" COMMENT {literal(description)}" if description else ""
