"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.sources.warehouse import LAYER_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Synthetic suffixes that try to close any wrapper a parser adds around a JSON value.
JSON_INJECTION_SUFFIXES = [
    '],"x":[1',
    '],"closed":true} junk',
    ' ]\n, "found":[{}',
    ',"closed":true} junk',
]


def day(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def utc_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc) if text else None


def arrow_table(
    schema: str, rows: Iterable[Sequence[Any] | dict[str, Any]]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, schema.split(","))
        ]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any] | dict[str, Any]]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_dataset(
    data_dir: Path, **tables: Iterable[Sequence[Any] | dict[str, Any]]
) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def new_namespaces() -> dict[str, str]:
    """Generate a unique catalog namespace for each of the three layers."""
    return {layer: f"{layer}_{uuid4().hex}" for layer in LAYER_TABLES}


def item(
    product: Any, price: Any = 10.0, quantity: Any = 1, **others: Any
) -> dict[str, Any]:
    return {"id": product, "price": price, "quantity": quantity, **others}


def order(
    order_id: int | None,
    user_id: int | None = 1,
    placed: str | None = "2026-01-15",
    items: list[Any] | str | None = None,
    status: str | None = "delivered",
) -> tuple[Any, ...]:
    """Build a bronze order row. ``items`` is either a list to encode as JSON or the raw column value."""
    return (
        order_id,
        user_id,
        utc_timestamp(placed),
        json.dumps(items) if isinstance(items, list) else items,
        status,
    )


def customer(customer_id: str | None, **overrides: Any) -> dict[str, Any]:
    """Build a bronze customer row with a default email, parsing its two timestamps from ISO strings."""
    timestamps = {
        key: utc_timestamp(overrides.pop(key))
        for key in ("date_of_birth", "registered_at")
        if key in overrides
    }
    return {
        "customer_id": customer_id,
        "email": f"{customer_id}@shop.example",
        **overrides,
        **timestamps,
    }


def make_responses(
    array_key: str, *pages: tuple[str, list[Any] | str]
) -> list[tuple[Any, ...]]:
    """Build response rows with sequential IDs from (run date, records or raw body) pairs."""
    return [
        (
            response_id,
            day(run_date),
            page if isinstance(page, str) else json.dumps({array_key: page}),
        )
        for response_id, (run_date, page) in enumerate(pages)
    ]


def make_event(
    order_id: Any, occurred_at: str | None = None, **overrides: Any
) -> dict[str, Any]:
    """Build the body of an order message."""
    defaults = {
        "customer_id": "1",
        "product_id": "1",
        "amount": 10.0,
        "status": "pending",
    }
    return {"order_id": order_id, **defaults, "event_time": occurred_at, **overrides}


def messages(
    *bodies: dict[str, Any] | str | bytes, published: str = "2026-04-01T12:00"
) -> list[tuple[Any, ...]]:
    """Build order message rows with sequential IDs from event dicts, strings or bytes."""
    serialized = (
        json.dumps(body) if isinstance(body, dict) else body for body in bodies
    )
    payloads = (text.encode() if isinstance(text, str) else text for text in serialized)
    return [
        (message_id, utc_timestamp(published), body)
        for message_id, body in enumerate(payloads)
    ]


def evaluate(
    spark: SparkSession, sql: str, values: Iterable[Any], data_type: str = "string"
) -> list[Any]:
    """Evaluate a SQL expression with each input as the ``value`` column, returning results in input order."""
    input_df = create_df(spark, f"place bigint, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(
            collect_sorted_rows(input_df.selectExpr("place", sql)),
            key=lambda row: row[0],
        )
    ]


def collect_sorted_rows(
    result: DataFrame | pa.Table, *columns: str
) -> list[tuple[Any, ...]]:
    """Collect rows as tuples in a canonical order, with nulls first and timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    rows = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Doubles may differ by rounding error well below a cent."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    pairs = zip(collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True)
    assert [pair for pair in pairs if not all(map(_same_value, *pair))][:3] == []


def run_in_duckdb(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value: Any) -> tuple[int, Any]:
    if value is None:
        return 0, 0
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.11g}"))
    return 1, value


def _same_value(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        is_close = (
            math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
            and not abs(left - right) > 1e-3
        )
        return is_close or (math.isnan(left) and math.isnan(right))
    return left == right
