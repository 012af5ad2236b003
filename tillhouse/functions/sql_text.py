"""Helpers for quoting SQL and running SQL queries on DataFrames."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, also preventing Spark's ``${variable}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def bind_values(name: str, body: str, **values: str) -> str:
    """Bind ``name`` to a struct of ``values`` in the SQL expression ``body``, evaluating each value once."""
    fields = ", ".join(f"{value} AS {field}" for field, value in values.items())
    return f"transform(array(struct({fields})), {name} -> {body})[0]"


def timestamp_or_now(timestamp: datetime | None) -> str:
    """Return a SQL literal for ``timestamp``, or ``current_timestamp()`` if it is None."""
    return (
        f"TIMESTAMP {literal(timestamp.isoformat())}"
        if timestamp
        else "current_timestamp()"
    )


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame of strings, numbers and booleans, inlined in the query plan to avoid Python workers."""
    column_names = [column.split()[0] for column in schema.split(",")]
    records_json = json.dumps(
        [dict(zip(column_names, row, strict=True)) for row in rows]
    )
    return spark.sql(
        f"SELECT inline(from_json({literal(records_json)}, {literal(f'array<struct<{schema}>>')}))"
    )


def run_sql_on_dataframes(
    build_sql: Callable[..., str], *dfs: DataFrame, **options: object
) -> DataFrame:
    """Register ``dfs`` as temporary views and run the SELECT that ``build_sql`` generates from their names."""
    spark = dfs[0].sparkSession
    view_names = [f"frame_{uuid4().hex}" for _ in dfs]
    try:
        for view_name, df in zip(view_names, dfs, strict=True):
            # Dropping a view uncaches its plan. The no-op filter makes the plan distinct, preserving the caller's cache.
            df.filter("true").createTempView(view_name)
        return spark.sql(build_sql(*view_names, **options))
    finally:
        for view_name in view_names:
            spark.catalog.dropTempView(view_name)
