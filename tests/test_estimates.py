"""Test that approximate aggregates stay within their stated error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import collect_sorted_rows, run_in_duckdb
from tillhouse.analytics import queries
from tillhouse.duckdb_statements import inline_dependencies


@pytest.fixture(params=["ordinary", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def exact_rows(sql, data_dir):
    return collect_sorted_rows(run_in_duckdb(inline_dependencies(sql), data_dir))


def is_close(estimate, values):
    return abs(estimate - len(set(values))) <= max(0.05 * len(set(values)), 2)


def test_category_reach_is_within_tolerance_at_every_grain(spark, data_dir):
    groups = defaultdict(list)
    lines = exact_rows(
        "SELECT month_start, product_category, order_id, user_id FROM categorised_lines",
        data_dir,
    )
    for month, category, *ids in lines:
        grains = {
            "month_category": (month, category),
            "month": (month, None),
            "category": (None, category),
        }
        for grain, key in (grains | {"total": (None, None)}).items():
            groups[(grain, *key)].append(ids)
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(queries.approx_category_reach(spark, data_dir))
    }
    assert estimates.keys() == groups.keys()
    for group, (line_count, order_count, customer_count) in estimates.items():
        order_ids, user_ids = zip(*groups[group], strict=True)
        assert (
            line_count == len(order_ids)
            and is_close(order_count, order_ids)
            and is_close(customer_count, user_ids)
        )


def test_active_customers_are_within_tolerance_for_each_rolling_window(spark, data_dir):
    users_by_date = defaultdict(list)
    for order_date, user_id in exact_rows(
        "SELECT order_date, user_id FROM stg_orders WHERE order_date NOTNULL", data_dir
    ):
        users_by_date[order_date].append(user_id)
    estimates = collect_sorted_rows(queries.approx_active_customers(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (order_date, len(user_ids))
        for order_date, user_ids in sorted(users_by_date.items())
    ]
    for window_end, _, *active_counts in estimates:
        for window_days, estimate in zip((1, 7, 30), active_counts, strict=True):
            dates = (
                window_end - timedelta(days=offset) for offset in range(window_days)
            )
            assert is_close(
                estimate,
                [
                    user_id
                    for order_date in dates
                    for user_id in users_by_date.get(order_date, ())
                ],
            )


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    totals = defaultdict(list)
    facts_sql = "SELECT date_trunc('month', order_date)::DATE, status_group, net_order_total FROM order_facts"
    for month, group, total in exact_rows(
        f"{facts_sql} WHERE net_order_total NOTNULL", data_dir
    ):
        totals[month, group].append(total)
    estimates = collect_sorted_rows(
        queries.approx_order_value_quantiles(spark, data_dir)
    )
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(values) for group, values in totals.items()
    }
    for month, group, count, *quantiles in estimates:
        values, tolerance = sorted(totals[month, group]), 0.005 * count + 1
        for level, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= level * count
                <= bisect_right(values, value) + tolerance
            )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    rows = exact_rows("SELECT customer_id, product_id FROM streaming_orders", data_dir)
    counts = Counter(
        key for row in rows for key in zip(("customer", "product"), row, strict=True)
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_heavy_hitters(spark, data_dir))
    }
    assert estimates.keys() >= {
        key for key, count in counts.items() if count >= 0.01 * len(rows)
    }
    for key, (estimate, total) in estimates.items():
        assert total == len(rows) and counts[key] >= 0.005 * total
        assert abs(estimate - counts[key]) <= max(0.005 * total, 1)
