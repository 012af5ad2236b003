"""Declarative column-level data quality checks, evaluated in one scan per table regardless of the check count."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, zeroifnull

from tillhouse.functions.sql_text import literal, literal_table
from tillhouse.operators.id_sets import IdSet
from tillhouse.session import map_concurrently

ERROR = "error"
WARN = "warn"
PASS = "pass"

CHECK_KEY_COLUMNS = ("table_name", "column_name", "check_kind")

TableLoader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check:
    """Base class holding a check's severity and the fields that identify it in the report."""

    table: str
    column: str
    kind: str
    severity: str


@dataclass(frozen=True)
class ColumnCheck(Check):
    """A single-column check. ``suspect`` is the SQL predicate that selects candidate violations.

    If ``allowed_per_value`` is set, each value whose candidate row count exceeds it counts as one failure.
    Otherwise, each candidate row counts as one failure.
    """

    suspect: str
    allowed_per_value: int | None = None


@dataclass(frozen=True)
class QueryCheck(Check):
    """A check defined by a query that returns the failing rows."""

    failing_rows: Callable[[TableLoader], DataFrame]


def not_null(table: str, column: str, severity: str = ERROR) -> ColumnCheck:
    """Build a check that counts one failure per row where the column is null."""
    return ColumnCheck(table, column, "not_null", severity, f"{column} IS NULL")


def unique(table: str, column: str, severity: str = ERROR) -> ColumnCheck:
    """Build a check that counts one failure per duplicated non-null value."""
    return ColumnCheck(
        table, column, "unique", severity, f"{column} IS NOT NULL", allowed_per_value=1
    )


def accepted_values(
    table: str, column: str, values: Iterable[str], severity: str = ERROR
) -> ColumnCheck:
    """Build a check that counts one failure per distinct value not in ``values``."""
    predicate = f"{column} NOT IN ({', '.join(map(literal, values))})"
    return ColumnCheck(
        table, column, "accepted_values", severity, predicate, allowed_per_value=0
    )


def expression(
    table: str, column: str, condition: str, severity: str = ERROR
) -> ColumnCheck:
    """Build a check that fails each row where the SQL ``condition`` is false or the numeric column is NaN."""
    return ColumnCheck(
        table, column, "expression", severity, f"NOT ({condition}) OR isnan({column})"
    )


def key(table: str, column: str) -> tuple[ColumnCheck, ColumnCheck]:
    """Build the not-null and uniqueness checks for a key column."""
    return not_null(table, column), unique(table, column)


def run_checks(
    load_table: TableLoader, checks: Sequence[Check], stored: bool = False
) -> DataFrame:
    """Return one row per check, including passing checks, with its failure count and outcome.

    For ``stored`` tables, an extra scan prefilters bigint uniqueness checks so only possible duplicates are shuffled.
    """
    count_dfs = [
        check.failing_rows(load_table).select(
            lit(check_id).alias("check"), count("*").alias("failures")
        )
        for check_id, check in enumerate(checks)
        if isinstance(check, QueryCheck)
    ]
    if any(isinstance(check, ColumnCheck) for check in checks):
        violations = _count_violations(load_table, checks, stored)
        count_dfs.append(
            violations.selectExpr(
                "check", "nvl2(failed_value, 1, row_count) AS failures"
            )
        )
    failures = (
        reduce(DataFrame.union, count_dfs)
        .groupBy("check")
        .agg(F.sum("failures").alias("failures"))
    )
    return (
        _build_checks_table(failures.sparkSession, checks)
        .join(failures, "check", "left")
        .select(
            *CHECK_KEY_COLUMNS,
            "severity",
            zeroifnull("failures").alias("failures"),
            when(col("failures") > 0, col("severity")).otherwise(PASS).alias("outcome"),
        )
    )


def report_unevaluated_checks(
    spark: SparkSession, checks: Sequence[Check]
) -> DataFrame:
    """Return report rows for checks that could not run, with an error outcome and a null failure count."""
    return _build_checks_table(spark, checks).select(
        *CHECK_KEY_COLUMNS,
        "severity",
        lit(None).cast("long").alias("failures"),
        lit(ERROR).alias("outcome"),
    )


def find_failed_values(
    load_table: TableLoader, checks: Sequence[ColumnCheck]
) -> DataFrame:
    """Return the failing values and their row counts for checks that set ``allowed_per_value``."""
    checks = [check for check in checks if check.allowed_per_value is not None]
    violations = _count_violations(load_table, checks)
    labelled_violations = violations.join(
        _build_checks_table(violations.sparkSession, checks), "check"
    )
    return labelled_violations.select(*CHECK_KEY_COLUMNS, "failed_value", "row_count")


def find_failed_rows(
    load_table: TableLoader, checks: Sequence[ColumnCheck], row_keys: Mapping[str, str]
) -> DataFrame:
    """Return the rows that fail expression checks. ``row_keys`` maps each table to its row key SQL expression."""
    failed_row_dfs = (
        load_table(check.table)
        .filter(check.suspect)
        .select(
            lit(check.table).alias("table_name"),
            lit(check.column).alias("column_name"),
            lit(check.severity).alias("severity"),
            expr(row_keys[check.table]).cast("string").alias("row_key"),
            col(check.column).cast("double").alias("failed_value"),
        )
        for check in checks
        if check.kind == "expression"
    )
    return reduce(DataFrame.union, failed_row_dfs)


def _count_violations(
    load_table: TableLoader, checks: Sequence[Check], stored: bool = False
) -> DataFrame:
    """Count violating rows by column check ID and failed value. The value is null for row-level checks.

    Bigint values stay numeric through the shuffle; only failing values are cast to string.
    """
    checks_by_table: dict[str, dict[int, ColumnCheck]] = defaultdict(dict)
    for check_id, check in zip(_assign_check_ids(checks), checks):
        if isinstance(check, ColumnCheck):
            checks_by_table[check.table][check_id] = check
    check_inputs = [
        (load_table(table), table_checks)
        for table, table_checks in checks_by_table.items()
    ]
    if stored:
        candidate_dfs = map_concurrently(
            check_inputs[0][0].sparkSession,
            lambda pair: _prefilter_candidate_violations(*pair),
            check_inputs,
        )
    else:
        candidate_dfs = [_select_candidate_violations(*pair) for pair in check_inputs]
    return (
        reduce(DataFrame.union, candidate_dfs)
        .filter("check IS NOT NULL")
        .groupBy("check", "allowed", "number", "text")
        .agg(count("*").alias("row_count"))
        .filter("row_count > allowed")
        .selectExpr(
            "check", "coalesce(text, string(number)) AS failed_value", "row_count"
        )
    )


def _select_candidate_violations(
    df: DataFrame, checks: Mapping[int, ColumnCheck]
) -> DataFrame:
    dtypes, case_exprs = dict(df.dtypes), []
    for check_id, check in checks.items():
        value = "NULL" if check.allowed_per_value is None else check.column
        bigint_value, string_value = (
            (value, "NULL") if dtypes.get(check.column) == "bigint" else ("NULL", value)
        )
        fields_sql = f"{check.allowed_per_value or 0} AS allowed, bigint({bigint_value}) AS number, string({string_value}) AS text"
        case_exprs.append(
            f"CASE WHEN {check.suspect} THEN struct({check_id} AS check, {fields_sql}) END"
        )
    return df.selectExpr(f"inline(array({', '.join(case_exprs)}))")


def _prefilter_candidate_violations(
    df: DataFrame, checks: Mapping[int, ColumnCheck]
) -> DataFrame:
    """Like :func:`_select_candidate_violations`, but skip most unique bigint values where the check allows them."""
    dtypes = dict(df.dtypes)
    candidate_dfs = []
    other_checks = {}
    for check_id, check in checks.items():
        if check.allowed_per_value and dtypes.get(check.column) == "bigint":
            possible_duplicates = IdSet.possibly_repeated(df, check.column).within(
                df, check.column
            )
            candidate_dfs.append(
                _select_candidate_violations(possible_duplicates, {check_id: check})
            )
        else:
            other_checks[check_id] = check
    return reduce(
        DataFrame.union,
        (
            [*candidate_dfs, _select_candidate_violations(df, other_checks)]
            if other_checks
            else candidate_dfs
        ),
    )


def _assign_check_ids(checks: Sequence[Check]) -> list[int]:
    """Return an ID per check. Checks that differ only in kind and severity share an ID and are evaluated once."""
    rules = [replace(check, kind="", severity="") for check in checks]
    return [rules.index(rule) for rule in rules]


def _build_checks_table(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    schema = "check int, table_name string, column_name string, check_kind string, severity string"
    checks_with_ids = zip(_assign_check_ids(checks), checks)
    rows = (
        (check_id, check.table, check.column, check.kind, check.severity)
        for check_id, check in checks_with_ids
    )
    return literal_table(spark, schema, rows)
