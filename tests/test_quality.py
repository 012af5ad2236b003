"""Tests for data quality checks, suite results and failure reports, using synthetic invalid rows."""

from __future__ import annotations

from collections import Counter

from tests.support import create_df, item, order, collect_sorted_rows
from tillhouse.models import silver
from tillhouse.plans.build import build_scratch_warehouse
from tillhouse.quality import checks, reconciliation, rejects, suite
from tillhouse.schemas import RAW_ORDERS_SCHEMA
from tillhouse.sources.dataset import Dataset

CHECKS = [
    checks.not_null("things", "name", checks.WARN),
    checks.unique("things", "name"),
    checks.accepted_values("things", "name", ["a", "it's"]),
    checks.expression("things", "price", "price >= 0"),
]


def get_check_results(spark, rows):
    df = create_df(spark, "name string, price double", rows)
    return collect_sorted_rows(
        checks.run_checks(lambda name: df, CHECKS), "check_kind", "failures", "outcome"
    )


def test_checks_count_failing_values_or_rows_depending_on_kind(spark):
    rows = [
        ("a", -1.0),
        ("a", -1.0),
        ("a", None),
        ("A", float("nan")),
        ("", 0.0),
        ("", 1.0),
        (None, 1.0),
        (None, 1.0),
    ]
    assert get_check_results(spark, rows) == [
        ("accepted_values", 2, "error"),
        ("expression", 3, "error"),
        ("not_null", 2, "warn"),
        ("unique", 2, "error"),
    ]


def test_valid_and_empty_tables_pass(spark):
    for rows in ([("a", 0.0), ("it's", None)], []):
        assert {row[1:] for row in get_check_results(spark, rows)} == {(0, "pass")}


def test_suite_declares_49_distinct_checks():
    assert (
        len({(check.table, check.column, check.kind) for check in suite.ALL_CHECKS})
        == len(suite.ALL_CHECKS)
        == 49
    )
    assert Counter(check.severity for check in suite.ALL_CHECKS) == {
        "error": 45,
        "warn": 4,
    }


def test_unreadable_table_does_not_block_other_checks(spark, awkward_dir):
    warehouse = build_scratch_warehouse(Dataset(spark, awkward_dir), ["stg_products"])
    uniqueness_checks = [
        checks.unique(name, "product_id") for name in ("stg_products", "dim_products")
    ]
    result = suite.run_suite(warehouse, uniqueness_checks)
    assert collect_sorted_rows(result.report, "table_name", "failures", "outcome") == [
        ("dim_products", None, "error"),
        ("stg_products", 0, "pass"),
    ]
    assert not result.passed


def test_order_total_reconciliation_has_one_cent_tolerance(spark):
    facts_df = create_df(
        spark,
        "order_id bigint, net_order_total double",
        [(1, 0.07), (2, 0.08), (3, None), (4, 9.0)],
    )
    lines_df = create_df(
        spark,
        "order_id bigint, discounted_line_total double",
        [(n, 0.03) for n in (1, 1, 2, 2, 3)],
    )
    assert collect_sorted_rows(
        reconciliation.find_stale_order_totals(facts_df, lines_df)
    ) == [(2, 0.08, 0.06, 0.02)]


def test_staged_and_quarantined_row_counts_sum_to_bronze(spark, awkward_dir):
    warehouse = build_scratch_warehouse(
        Dataset(spark, awkward_dir), ["stg_orders", "stg_products", "stg_customers"]
    )
    for name, rejected_df in rejects.quarantine_rejects(warehouse).items():
        raw_df = warehouse.table(name)
        staged_df = warehouse.table(name.replace("raw", "stg"))
        assert rejected_df.columns == [*raw_df.columns, "reason"]
        assert staged_df.count() + rejected_df.count() == raw_df.count()
        assert rejected_df.drop("reason").exceptAll(raw_df).isEmpty()


def test_item_validation_reports_each_problem_without_raising(spark):
    items = [
        item(1),
        item("x", "n/a", 1.5),
        None,
        {"id": {"a": 1}, "price": 1, "quantity": 1},
    ]
    raw_df = create_df(
        spark,
        RAW_ORDERS_SCHEMA,
        [order(1, items=items), order(2, items="{}"), order(3, items=[]), order(4)],
    )
    assert collect_sorted_rows(
        rejects.find_item_problems(raw_df), "order_id", "item_position", "problem"
    ) == [
        (1, 2, "bad_id"),
        (1, 2, "bad_quantity"),
        (1, 2, "no_price"),
        (1, 3, "not_object"),
        (1, 4, "no_id"),
        (2, None, "not_array"),
        (3, None, "empty_array"),
        (4, None, "null_products"),
    ]


def test_line_total_reconciliation_has_one_cent_tolerance(spark):
    items = [item(1, 0.1, 3, total=0.31), item(2, 0.1, 3, total=0.32), item(3, 0.1, 3)]
    lines_df = silver.order_lines(
        silver.stg_orders(create_df(spark, RAW_ORDERS_SCHEMA, [order(1, items=items)]))
    )
    assert collect_sorted_rows(
        reconciliation.find_line_total_mismatches(lines_df), "product_id", "difference"
    ) == [(2, 0.02)]
