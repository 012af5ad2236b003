"""Parse and price each order's JSON array of items. All helpers return SQL expression strings."""

from __future__ import annotations

from tillhouse.functions import json_values, scalars
from tillhouse.functions.sql_text import literal, bind_values

INTEGER_KEYS = ("id", "quantity")
DECIMAL_KEYS = ("price", "total", "discountPercentage")

_ITEM_FIELDS = [f"{key}: bigint" for key in INTEGER_KEYS] + [
    f"{key}: double" for key in DECIMAL_KEYS
]


def parse_well_formed_items(items_json: str) -> str:
    """Parse a JSON array of objects with plain numeric values into typed items. Other input yields null."""
    return json_values.parse_strict(
        items_json, f"array<struct<{', '.join(_ITEM_FIELDS)}>>"
    )


def parse_items_as_text(items_json: str) -> str:
    """Parse any JSON array into items with string fields. Non-object elements become null.

    An id or quantity that is an object or array is treated as missing.
    """
    fields = f"from_json(object, {literal(json_values.string_struct_type(INTEGER_KEYS + DECIMAL_KEYS))})"
    parsed = f"transform({json_values.extract_objects(items_json)}, object -> struct(object AS object, {fields} AS fields))"
    values = [
        f"{json_values.JsonField('item.object', 'item.fields', key).scalar()} AS {key}"
        for key in INTEGER_KEYS
    ]
    values += [f"item.fields.{key} AS {key}" for key in DECIMAL_KEYS]
    return f"transform({parsed}, item -> CASE WHEN item.object IS NOT NULL THEN struct({', '.join(values)}) END)"


def parse_typed_items(items_json: str) -> str:
    """Parse any JSON array into typed items. Other input yields null.

    Most orders are well formed and need a single typed parse. The rest fall back to per-field parsing,
    where an invalid price becomes null and an invalid id or quantity fails the job.
    """
    strict = [
        scalars.require_converted(
            scalars.parse_integer(f"item.{key}"),
            f"item.{key}",
            f"item {key} is no whole number",
        )
        + f" AS {key}"
        for key in INTEGER_KEYS
    ]
    lenient = [
        f"{scalars.parse_double(f'item.{key}')} AS {key}" for key in DECIMAL_KEYS
    ]
    fallback = f"transform({parse_items_as_text(items_json)}, item -> struct({', '.join(strict + lenient)}))"
    return f"coalesce({parse_well_formed_items(items_json)}, {fallback})"


def discounted_total(price: str, quantity: str, discount_pct: str) -> str:
    """Compute ``price * quantity * (1 - discount_pct / 100)``, rounded to cents with ties away from zero.

    Double arithmetic gives the nearest cent unless floating-point error could cross a half-cent boundary.
    Only those lines are recomputed in decimals. For gross amounts of 1e19 or more, where a double has no
    cent precision, the double result is used as is.
    """
    approx_cents = f"({price} * {quantity} * (100 - {discount_pct}))"
    error_bound = f"abs({price} * {quantity}) * (100 + abs({discount_pct})) * 1e-14"
    exact_total = f"sign({approx_cents}) * double({_exact_cents(price, quantity, discount_pct)} * 0.01)"
    is_safe_to_round = (
        f"abs({approx_cents} - rint({approx_cents})) < 0.5 - {error_bound}"
    )
    return f"if({is_safe_to_round}, rint({approx_cents}) / 100, coalesce({exact_total}, {approx_cents} / 100)) + 0"


def _exact_cents(price: str, quantity: str, discount_pct: str) -> str:
    """Compute the absolute discounted line total in rounded cents using decimal arithmetic.

    Spark rounds products that exceed 38 digits, so integer and fractional parts are multiplied separately.
    """
    gross_frac = "CAST(line.gross % 1 AS DECIMAL(18, 18))"
    percent_frac = "CAST(given.percent % 1 AS DECIMAL(17, 17))"
    rounded = bind_values(
        "part",
        "part.wholes + floor(part.high) + floor(part.low) + round(part.high % 1 + part.low % 1 + part.rests)",
        wholes="try_cast(try_multiply(floor(line.gross), floor(given.percent)) AS DECIMAL(30, 0))",
        high=f"CAST(floor(line.gross) AS DECIMAL(20, 0)) * {percent_frac}",
        low=f"{gross_frac} * CAST(floor(given.percent) AS DECIMAL(19, 0))",
        rests=f"{gross_frac} * {percent_frac}",
    )
    gross = (
        "try_cast(try_multiply(floor(given.price), given.units) AS DECIMAL(19, 0)) "
        "+ CAST(CAST(given.price % 1 AS DECIMAL(18, 18)) * given.units AS DECIMAL(37, 18))"
    )
    return bind_values(
        "given",
        bind_values("line", rounded, gross=gross),
        price=f"try_cast(abs({price}) AS DECIMAL(38, 18))",
        units=f"abs(CAST({quantity} AS DECIMAL(19, 0)))",
        percent=f"abs(100 - try_cast({discount_pct} AS DECIMAL(35, 17)))",
    )
