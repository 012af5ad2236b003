"""Data quality check definitions for the warehouse, and the job that runs them."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tillhouse.operators.stages import materialize
from tillhouse.quality import reconciliation
from tillhouse.quality.checks import (
    ERROR,
    PASS,
    WARN,
    Check,
    QueryCheck,
    TableLoader,
    accepted_values,
    expression,
    key,
    not_null,
    run_checks,
    report_unevaluated_checks,
    unique,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_TABLE = "quality_report"

_SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Accepted values for the categorical columns.
ORDER_STATUSES = (
    "pending",
    "processing",
    "shipped",
    "delivered",
    "cancelled",
    "returned",
    "unknown",
)
GENDERS = ("male", "female", "other")
STATUS_GROUPS = ("completed", "failed", "in_progress")

BRONZE_CHECKS = (
    *key("raw_orders", "order_id"),
    not_null("raw_orders", "user_id"),
    *key("raw_products", "product_id"),
    *key("raw_customers", "customer_id"),
    not_null("raw_customers", "email"),
)

SILVER_CHECKS = (
    *key("stg_orders", "order_id"),
    not_null("stg_orders", "user_id"),
    not_null("stg_orders", "products"),
    accepted_values("stg_orders", "status", ORDER_STATUSES),
    *key("stg_products", "product_id"),
    not_null("stg_products", "category"),
    not_null("stg_products", "price"),
    expression("stg_products", "price", "price >= 0"),
    *key("stg_customers", "customer_id"),
    *key("stg_customers", "email"),
    accepted_values("stg_customers", "gender", GENDERS),
)

# The source sends some orders without a date or without items, so the affected checks only warn.
GOLD_CHECKS = (
    *key("dim_customers", "customer_id"),
    *key("dim_customers", "email"),
    not_null("dim_customers", "total_orders"),
    expression("dim_customers", "total_orders", "total_orders >= 0"),
    *key("dim_products", "product_id"),
    not_null("dim_products", "list_price"),
    expression("dim_products", "list_price", "list_price >= 0"),
    not_null("dim_products", "category"),
    *key("fct_orders", "order_id"),
    not_null("fct_orders", "customer_id"),
    not_null("fct_orders", "order_date", WARN),
    not_null("fct_orders", "net_order_total", WARN),
    expression("fct_orders", "net_order_total", "net_order_total >= 0", WARN),
    accepted_values("fct_orders", "status_group", STATUS_GROUPS),
    not_null("mart_revenue_by_category", "month_start", WARN),
    not_null("mart_revenue_by_category", "product_category"),
    not_null("mart_revenue_by_category", "net_revenue"),
    expression("mart_revenue_by_category", "net_revenue", "net_revenue >= 0"),
    expression(
        "mart_revenue_by_category",
        "pct_of_monthly_revenue",
        "pct_of_monthly_revenue BETWEEN 0 AND 100",
    ),
)

BUSINESS_CHECKS = (
    replace(unique("fct_orders", "order_id"), kind="no_duplicate_orders"),
    QueryCheck(
        "fct_orders",
        "net_order_total",
        "revenue_matches_items",
        ERROR,
        lambda tables: reconciliation.find_stale_order_totals(
            tables("fct_orders"), tables("int_order_items")
        ),
    ),
    QueryCheck(
        "streaming_orders",
        "amount",
        "valid_amounts",
        ERROR,
        lambda tables: reconciliation.find_invalid_stream_orders(
            tables("streaming_orders")
        ),
    ),
)

ALL_CHECKS = BRONZE_CHECKS + SILVER_CHECKS + GOLD_CHECKS + BUSINESS_CHECKS

# SQL expression that identifies a row in reports, for each table with an expression check.
ROW_KEYS = {
    "stg_products": "product_id",
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "fct_orders": "order_id",
    "mart_revenue_by_category": "coalesce(string(month_start), '') || '|' || product_category",
}


@dataclass(frozen=True)
class SuiteResult:
    """Result of a suite run: a report with one row per check, and check counts by outcome."""

    report: DataFrame
    outcomes: Counter[str]

    @property
    def passed(self) -> bool:
        """True if no check has an error outcome. Warnings do not fail the suite."""
        return not self.outcomes[ERROR]


def run_suite(
    warehouse: Warehouse,
    checks: Sequence[Check] = ALL_CHECKS,
    tables: TableLoader | None = None,
    stored: bool = False,
) -> SuiteResult:
    """Check the published views and stored tables, or ``tables`` if given, and write the report to a gold table.

    All checks run as one job. If a table cannot be read, they are retried per table, and only checks that depend
    on it are reported as errors. Set ``stored`` when none of the tables is a view; see :func:`run_checks`.
    """
    tables = tables or warehouse.table
    try:
        warehouse.gold.replace_table(REPORT_TABLE, run_checks(tables, checks, stored))
    except _SPARK_ERRORS as error:
        log.warning(
            "The checks failed as one job and are run table by table: %s", error
        )
        warehouse.gold.replace_table(
            REPORT_TABLE, _run_separately(warehouse, tables, checks)
        )
    report = warehouse.gold.table(REPORT_TABLE)
    rows = report.collect()
    for row in rows:
        log.info("%s: %s.%s %s, failures: %s", row.outcome, *row[:3], row.failures)
    result = SuiteResult(report, Counter(row.outcome for row in rows))
    summary = ", ".join(
        f"{result.outcomes[outcome]} {outcome}" for outcome in (PASS, WARN, ERROR)
    )
    if result.passed:
        log.info("Data checks passed: %s", summary)
    else:
        log.error("Data checks failed: %s", summary)
    return result


def _run_separately(
    warehouse: Warehouse, tables: TableLoader, checks: Sequence[Check]
) -> DataFrame:
    """Build the report with one job per table for column checks and one job per query check."""
    groups: dict[str | Check, list[Check]] = defaultdict(list)
    for check in checks:
        groups[check if isinstance(check, QueryCheck) else check.table].append(check)

    def run_group(group: list[Check]) -> DataFrame:
        try:
            return materialize(run_checks(tables, group))
        except _SPARK_ERRORS as error:
            log.error("Could not check %s: %s", group[0].table, error)
            return report_unevaluated_checks(warehouse.spark, group)

    return reduce(
        DataFrame.union, map_concurrently(warehouse.spark, run_group, groups.values())
    )
