"""Filtering and counting rows with ID bitmaps gives the same results as a regular join or count."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.support import create_df, collect_sorted_rows
from tillhouse.operators import stages
from tillhouse.operators.distinct import count_ids_and_sum
from tillhouse.operators.id_sets import IdSet
from tillhouse.quality.checks import key, run_checks
from tillhouse.quality.reconciliation import find_stale_order_totals

MEMBERS = [None, -(2**63), -1, 63, 2**62, 2**63 - 1]
NON_MEMBERS = [-65, 0, 64, 127, 575]


def ids(spark, values):
    return create_df(spark, "id bigint", zip(values))


@pytest.mark.parametrize("broadcast_bytes", [0, stages.MAX_BROADCAST_BYTES])
def test_id_set_filters_rows_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(stages, "MAX_BROADCAST_BYTES", broadcast_bytes)
    id_set = IdSet.of(ids(spark, 2 * MEMBERS), "id")
    df = ids(spark, MEMBERS + NON_MEMBERS)
    assert collect_sorted_rows(id_set.within(df, "id")) == list(zip(MEMBERS))
    assert collect_sorted_rows(id_set.outside(df, "id")) == list(zip(NON_MEMBERS))


def test_distinct_counts_and_sums_are_exact_for_stored_table(spark):
    df = create_df(
        spark,
        "key bigint, id bigint",
        [(1, None), *((None, value) for value in 2 * (MEMBERS + NON_MEMBERS))],
    )
    counts_df = count_ids_and_sum(
        df, ["key"], {"ids": "id"}, {"rows": lit(1)}, stored=True
    )
    assert collect_sorted_rows(counts_df) == [(None, 10, 22), (1, 0, 1)]


def test_key_check_counts_each_duplicate_key_once_for_stored_table(spark):
    df = ids(
        spark, [None, None, 1, 2, 2, 64, *3 * [65], 128, *4 * [129], *3 * [130], 999]
    )
    report = run_checks(lambda _: df, key("orders", "id"), stored=True)
    assert collect_sorted_rows(report, "check_kind", "failures") == [
        ("not_null", 2),
        ("unique", 4),
    ]


def test_detects_stale_totals_for_duplicate_orders_and_large_amounts(spark):
    facts = create_df(
        spark,
        "order_id bigint, net_order_total double",
        [(1, 2.0), (1, 3.0), (2, 2e13), (None, 1.0)],
    )
    lines = create_df(
        spark,
        "order_id bigint, discounted_line_total double",
        [(1, 2.0), (2, 3e13), (None, 2.0)],
    )
    assert collect_sorted_rows(
        find_stale_order_totals(facts, lines), "order_id", "discrepancy"
    ) == [(None, 1.0), (1, 1.0), (2, 1e13)]
