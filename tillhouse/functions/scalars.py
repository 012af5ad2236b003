"""Strict parsers for numeric and timestamp strings. Each returns null for invalid input.

Spark's casts are too lenient for source data: they accept ``1d`` and ``0x1p3`` as numbers and
``2026`` as a timestamp. Values are therefore validated against a regex before casting.
"""

from __future__ import annotations

from tillhouse.functions.sql_text import literal

_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

_ZONE = r"(Z|[+-]\d\d(?::?\d\d)?)?"
_ISO_DATE = r"\A\d{4}-\d\d-\d\d\z"
_STANDARD_DATE_TIME = rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE}\z"
_ANY_DATE_TIME = (
    rf"\A(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d):?(\d\d)(?:[.,](\d+))?{_ZONE}\z"
)
_TIME_WITHOUT_SECONDS = r"(T\d\d:?\d\d)(?=[Z+-]|\z)"


def parse_integer(text: str) -> str:
    """Parse an integer string as a bigint. Forms such as ``3.0`` and ``1e3`` are rejected."""
    return f"CASE WHEN {text} RLIKE {literal(_INTEGER)} THEN try_cast({text} AS BIGINT) END"


def finite_or_null(number: str) -> str:
    """Return the double ``number``, or null if it is infinite or NaN."""
    return f"CASE WHEN abs({number}) < double('Infinity') THEN {number} END"


def parse_double(text: str) -> str:
    """Parse a decimal string as a double. Values that are too large overflow to infinity."""
    return f"CASE WHEN {text} RLIKE {literal(_DECIMAL_NUMBER)} THEN try_cast({text} AS DOUBLE) END"


def parse_finite_double(text: str) -> str:
    """Parse a decimal string as a double, returning null unless it is finite."""
    return f"CASE WHEN {text} RLIKE {literal(_DECIMAL_NUMBER)} THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC unless it has an offset.

    Formats that Spark cannot cast (no seconds, no separators, a decimal comma) are normalized first.
    """
    with_seconds = f"regexp_replace({text}, {literal(_TIME_WITHOUT_SECONDS)}, '$1:00')"
    normalized = f"regexp_replace({with_seconds}, {literal(_ANY_DATE_TIME)}, '$1-$2-$3T$4:$5:$6.$7$8')"
    return (
        f"CASE WHEN {text} RLIKE {literal(_STANDARD_DATE_TIME)} THEN try_cast({text} AS TIMESTAMP) "
        f"WHEN {with_seconds} RLIKE {literal(_ANY_DATE_TIME)} THEN try_cast({normalized} AS TIMESTAMP) END"
    )


def parse_iso_date_or_timestamp(text: str) -> str:
    """Parse like :func:`parse_iso_timestamp`, but also accept a date-only value as midnight."""
    return f"if({text} RLIKE {literal(_ISO_DATE)}, try_cast({text} AS TIMESTAMP), {parse_iso_timestamp(text)})"


def require_converted(converted: str, source: str, message: str) -> str:
    """Return ``converted``, or fail the job with ``message`` and the value if a non-null ``source`` did not convert."""
    error = f"raise_error({literal(f'{message}: ')} || {source})"
    return f"coalesce({converted}, CASE WHEN {source} IS NOT NULL THEN {error} END)"
