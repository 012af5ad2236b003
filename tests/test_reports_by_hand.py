"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import (
    customer,
    day,
    item,
    utc_timestamp,
    order,
    make_responses,
    collect_sorted_rows,
    write_dataset,
)
from tillhouse.catalog import discover_queries

JAN, FEB, MAR, APR = (day(f"2026-0{month}-01") for month in range(1, 5))
RUN_1 = "2026-04-01"
RUN_2 = "2026-04-02"
RUN_3 = "2026-04-03"


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, columns="", **tables):
        return collect_sorted_rows(
            discover_queries()[name](spark, write_dataset(tmp_path, **tables)),
            *columns.split(),
        )

    return run_report


def make_order(
    order_id, order_date, price, user=1, product=1, status="delivered", **others
):
    return order(order_id, user, order_date, [item(product, price, **others)], status)


def listed(product_id, category="toys", **others):
    return {"product_id": product_id, "category": category, **others}


def make_stream_order(
    order_id,
    status,
    event_time,
    ingestion_time="2026-03-02T12:00",
    amount=1.0,
    buyer="1",
    product="1",
):
    return (
        order_id,
        buyer,
        product,
        amount,
        status,
        utc_timestamp(event_time),
        utc_timestamp(ingestion_time),
    )


def test_daily_trend_fills_date_gaps_and_resets_month_to_date_total(report):
    orders = [
        make_order(1, "2026-01-31", 0.1),
        make_order(1, "2026-01-31", 0.2),
        make_order(2, "2026-02-07", 5),
        make_order(3, None, 9),
    ]
    rows = report("daily_revenue_trend", raw_orders=orders)
    assert [row[1:] for row in rows] == [
        (1, 0.3, 0.3, 0.3),
        *6 * [(0, 0, 0.3, 0)],
        (1, 5, 5, 5),
    ]


def test_growth_requires_exact_prior_period_and_positive_baseline(report):
    revenue_by_date = {
        "2025-01-09": 10,
        "2025-11-09": 7,
        "2026-01-09": 15,
        "2026-02-09": 0,
        "2026-03-09": 4,
        None: 1,
    }
    rows = report(
        "category_growth",
        raw_orders=[
            make_order(n, *sale) for n, sale in enumerate(revenue_by_date.items())
        ],
    )
    expected_2026 = [(None, 10, None, 0.5), (15, None, -1, None), (0, None, None, None)]
    assert [row[3:] for row in rows] == 2 * [(None, None, None, None)] + expected_2026


def test_top_products_break_ties_by_id_and_are_limited_to_five(report):
    orders = [
        make_order(n, "2026-01-09", 9 if n == 7 else 1, product=n) for n in range(1, 8)
    ]
    rows = report(
        "top_products_by_category",
        "sales_rank product_id",
        raw_orders=[*orders, make_order(8, None, 99)],
    )
    assert rows == [(1, 7), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_geography_counts_order_with_two_customers_once_per_rollup_level(report):
    customers = [
        customer("1", city="Ur", country="A"),
        customer("2", city="Ur", country="B"),
    ]
    orders = [
        make_order(1, None, 1, user=1),
        make_order(1, None, 2, user=2),
        make_order(2, None, None, user=3),
    ]
    assert report(
        "revenue_by_geography", raw_orders=orders, raw_customers=customers
    ) == [
        ("city", "A", "Ur", 1, 1, 1),
        ("city", "B", "Ur", 1, 1, 2),
        ("city", "unknown", "unknown", 1, 1, 0),
        ("country", "A", None, 1, 1, 1),
        ("country", "B", None, 1, 1, 2),
        ("country", "unknown", None, 1, 1, 0),
        ("total", None, None, 2, 3, 3),
    ]


def test_status_mix_keeps_null_month_and_excludes_unpriced_orders_from_mean(report):
    orders = [
        make_order(1, None, 3),
        make_order(2, None, 5),
        order(3, placed=None),
        order(4, placed=None, status=None),
    ]
    expected = [
        (None, "completed", 3, 0.75, 8, 4),
        (None, "in_progress", 1, 0.25, None, None),
    ]
    assert report("order_status_mix", raw_orders=orders) == expected


def test_abc_classes_at_exactly_80_and_95_percent(report):
    orders = [
        make_order(n, None, price, product=n)
        for n, price in enumerate([0.8, 0.15, 0.05, -3])
    ]
    rows = report(
        "product_abc_classes", raw_orders=orders, raw_products=map(listed, range(4))
    )
    assert [row[2:] for row in rows] == [
        (1, 0.8, "A"),
        (2, 0.95, "B"),
        (3, 1, "C"),
        (4, 1, "C"),
    ]


def test_discount_band_boundaries(report):
    items = [
        item(1, 100, discountPercentage=discount)
        for discount in (None, -1, 0, 9.99, 10, 20, 100, 100.5)
    ]
    orders = [order(1, items=items)]
    rows = report(
        "discount_band_performance",
        "discount_band line_count net_revenue",
        raw_orders=orders,
    )
    single_line_bands = [
        ("low", 1, 90.01),
        ("medium", 1, 90),
        ("missing", 1, 100),
        ("none", 1, 100),
    ]
    assert rows == [("high", 2, 80), ("invalid", 2, 100.5), *single_line_bands]


def test_unified_sales_use_status_of_latest_timestamped_stream_event(report):
    orders = [
        make_order(1, "2026-03-01", 2, status=None),
        make_order(2, "2026-03-01", 9, status="returned"),
    ]
    events = [
        make_stream_order("a", "pending", "2026-03-01", amount=1.005),
        make_stream_order("a", "cancelled", None),
    ]
    events += [
        make_stream_order("b", "pending", "2026-03-01"),
        make_stream_order("b", " Cancelled", "2026-03-01T01:00"),
    ]
    events += [make_stream_order("c", None, "2026-03-01", product="001")]
    rows = report("unified_product_sales", raw_orders=orders, streaming_orders=events)
    assert rows == [(MAR, "001", 0, 0, 1, 1), (MAR, "1", 1, 2, 1, 1.01)]


def test_lifetime_value_breaks_category_ties_by_name(report):
    orders = [
        make_order(1, None, 5),
        make_order(2, None, 5, product=2, status="cancelled"),
        make_order(3, None, None, user=2, product=9),
    ]
    rows = report(
        "customer_lifetime_value",
        raw_orders=orders,
        raw_products=[listed(1), listed(2, "books")],
    )
    assert rows == [(1, 2, 10, 5, 5, "books"), (2, 1, 0, 0, 0, "unknown")]


def test_tied_customers_get_equal_rfm_scores(report):
    orders = [
        make_order(user_id, f"2026-04-0{user_id}", min(user_id, 3), user_id)
        for user_id in range(1, 7)
    ]
    rows = report(
        "customer_rfm_scores", "user_id r_score f_score m_score", raw_orders=orders
    )
    assert rows == [
        (1, 1, 1, 1),
        (2, 2, 1, 2),
        (3, 3, 1, 3),
        (4, 4, 1, 3),
        (5, 5, 1, 3),
    ]


def test_cohorts_skip_months_without_orders(report):
    purchases = [
        (1, "2026-01-31"),
        (1, "2026-03-01"),
        (1, "2026-03-09"),
        (2, "2026-01-01"),
        (3, "2026-03-01"),
        (3, None),
    ]
    rows = report(
        "cohort_retention",
        raw_orders=[order(n, *purchase) for n, purchase in enumerate(purchases)],
    )
    assert rows == [(JAN, 0, 2, 2, 1), (JAN, 2, 2, 1, 0.5), (MAR, 0, 1, 1, 1)]


def test_customer_is_overdue_only_beyond_twice_median_order_gap(report):
    dates_by_user = {
        1: ["03-26", "03-28", "03-28", "03-31"],
        2: ["03-29", "03-31"],
        3: ["03-01"],
    }
    orders = [
        order(1, user_id, f"2026-{month_day}")
        for user_id, dates in dates_by_user.items()
        for month_day in dates
    ]
    assert report("customer_order_gaps", raw_orders=orders) == [
        (1, 3, 2.5, 3, 5, False),
        (2, 2, 2, 2, 5, True),
    ]


def test_discount_response_matches_least_squares_fit(report):
    points = [
        (1, 0, 1),
        (1, 10, 3),
        (1, 20, 2),
        (1, 100, 9),
        (1, 5, 0),
        (2, 5, 1),
        (2, 5, 2),
    ]
    items = [
        item(product_id, 1, quantity, discountPercentage=discount)
        for product_id, discount, quantity in points
    ]
    toys_row, unknown_row = report(
        "discount_response",
        raw_orders=[order(1, items=items)],
        raw_products=[listed(1)],
    )
    assert toys_row[1:] == pytest.approx((3, 0.05, 1.5, 0.25)) and unknown_row[1:] == (
        2,
        None,
        None,
        None,
    )


def test_revenue_bridge_separates_volume_price_and_assortment_effects(report):
    orders = [
        make_order(1, "2026-01-09", 10, quantity=2),
        make_order(2, "2026-02-09", 11, quantity=3),
    ]
    orders += [
        make_order(3, "2026-01-09", 4, product=2),
        make_order(4, "2026-02-09", 5, product=3),
    ]
    assert report("category_revenue_bridge", raw_orders=orders) == [
        (FEB, "unknown", 24, 10, 3, 1, 38)
    ]


def test_funnel_derives_outcomes_from_status_not_event_time(report):
    events = [
        make_stream_order(order_id, "pending", "2026-03-01") for order_id in "abcd"
    ] + [make_stream_order("e", "pending", None)]
    events += [
        make_stream_order("a", "confirmed", None),
        make_stream_order("b", "confirmed", "2026-03-01T00:01"),
    ]
    events += [
        make_stream_order("b", "cancelled", None),
        make_stream_order("c", "confirmed", "2026-02-28"),
    ]
    events += [make_stream_order("f", "confirmed", None)]
    rows = report("order_confirmation_funnel", streaming_orders=events)
    assert rows == [
        (MAR, 4, 2, 1, 1, 60, 0.5),
        (day("2026-03-02"), 1, 0, 0, 1, None, 0),
    ]


def test_restatements_move_amended_order_between_months(report):
    prices = {1: 7, 2: 2}
    carts = [
        {"id": n, "userId": 1, "date": "2026-02-09", "products": [item(1, prices[n])]}
        for n in prices
    ]
    responses = make_responses("carts", (RUN_1, carts))
    rows = report(
        "revenue_restatements",
        raw_orders=[make_order(1, "2026-01-09", 10)],
        order_responses=responses,
    )
    assert rows == [(JAN, 0, 0, 10, -10), (FEB, 2, 7, 0, 9)]


def test_address_history_keeps_resends_and_profiles_without_date_or_email(report):
    def make_profile(customer_id, city, registered_at):
        return {
            "login": {"uuid": customer_id},
            "email": "x",
            "location": {"city": city},
            "registered": {"date": registered_at},
        }

    customers = [
        customer("1", city="Ash", registered_at="2026-01-01"),
        customer("1", city="Early"),
    ]
    customers += [
        customer("2", city="Quiet", email=None),
        customer("3", city="Ash", registered_at="2026-01-01"),
    ]
    first_batch = [
        make_profile("1", "Zell", "2026-01-01"),
        make_profile("3", "New", "2026-02-01"),
    ]
    responses = make_responses(
        "results",
        (RUN_1, first_batch),
        (RUN_2, [make_profile("3", "Stale", "2026-01-01")]),
    )
    columns = "customer_id version_no city valid_from valid_to"
    assert report(
        "customer_address_history",
        columns,
        raw_customers=customers,
        customer_responses=responses,
    ) == [
        ("1", 1, "Early", None, JAN),
        ("1", 2, "Ash", JAN, APR),
        ("1", 3, "Zell", APR, None),
        ("2", 1, "Quiet", None, None),
        ("3", 1, "Ash", JAN, FEB),
        ("3", 2, "New", FEB, None),
    ]


def test_source_freshness_ignores_responses_without_records(report):
    product_responses = make_responses(
        "products",
        ("2026-04-04", [{"id": 1}]),
        ("2026-04-05", []),
        ("2026-04-05", "<html>"),
    )
    tables = {
        "product_responses": product_responses,
        "order_responses": make_responses("carts", ("2026-04-05", [{}])),
    }
    orders = [order(1, placed="2026-03-01"), order(2, placed="2030-01-01")]
    rows = report("source_freshness", "table_name outcome", raw_orders=orders, **tables)
    assert [row for row in rows if row[1] != "error"] == [
        ("order_responses", "pass"),
        ("product_responses", "warn"),
    ]
    assert len(rows) == 7


def test_api_calls_are_counted_by_outcome(report):
    responses = make_responses(
        "carts",
        *((RUN_1, payload) for payload in ([{}, {}, 5], [], '{"error": 1}', "<html>")),
    )
    rows = report(
        "source_call_outcomes",
        "outcome record_count call_share",
        order_responses=responses,
    )
    failure_outcomes = ("empty_page", "no_records_array", "not_json_object")
    assert rows == [
        ("delivered", 2, 0.25),
        *((outcome, 0, 0.25) for outcome in failure_outcomes),
    ]


def test_catalog_changes_skip_empty_snapshot(report):
    old_snapshot = [
        {"id": 1, "price": 1, "title": "a"},
        {"id": 2, "price": 2},
        {"id": 4, "category": "Toys"},
    ]
    new_snapshot = [
        {"id": 1, "title": "b"},
        {"id": 3, "price": 3},
        {"id": 4, "category": " toys"},
    ]
    responses = make_responses(
        "products", (RUN_1, old_snapshot), (RUN_2, []), (RUN_3, new_snapshot)
    )
    rows = [
        row[1:] for row in report("catalog_daily_changes", product_responses=responses)
    ]
    assert rows == [
        (1, "changed", "price,title", 1, None),
        (2, "removed", None, 2, None),
        (3, "added", None, None, 3),
    ]


def test_column_profile_distinguishes_blank_from_padded_values(report):
    orders = [order(1, status=status) for status in (None, "", " ", " 😀b", "a", "a")]
    stats = {
        row[:2]: row[2:] for row in report("bronze_column_profile", raw_orders=orders)
    }
    assert stats["raw_orders", "status"] == (6, 1, 4, 2, 2, 1, 3)
    assert stats["raw_orders", "order_id"] == (6, 0, 1, 6, None, None, None)
    assert (
        stats["raw_products", "title"] == (0, 0, 0, 0, 0, 0, None) and len(stats) == 28
    )


def test_schema_drift_flags_quoted_number_as_new_field_type(report):
    responses = make_responses(
        "carts", (RUN_1, [{"id": 1}]), (RUN_2, [{"id": "1"}, {"id": 1.5, "Id": None}])
    )
    rows = [
        row[2:] for row in report("response_field_drift", order_responses=responses)
    ]
    expected_second_run = [
        ("Id", "null", 1, 0.5, True),
        ("id", "number", 1, 0.5, False),
        ("id", "string", 1, 0.5, True),
    ]
    assert rows == [("id", "number", 1, 1, False), *expected_second_run]


def test_volume_at_exactly_twice_or_half_baseline_is_not_anomalous(report):
    daily_counts = [*28 * [2], 4, 5, 1, 0, 2]
    orders = [
        order(n, placed=str(JAN + timedelta(day_offset)))
        for day_offset, count in enumerate(daily_counts)
        for n in range(count)
    ]
    labels = [row[3] for row in report("daily_volume_anomalies", raw_orders=orders)]
    assert labels == [
        *28 * ["no_baseline"],
        "normal",
        "spike",
        "normal",
        "drop",
        "normal",
    ]


def test_ingestion_lag_of_exactly_one_hour_is_not_late(report):
    event_times = [
        None,
        *(
            f"2026-03-02T{time}"
            for time in ("12:00:01", "11:59:58", "11:00:00", "10:59:59")
        ),
    ]
    (row,) = report(
        "ingestion_lag_by_hour",
        streaming_orders=[
            make_stream_order("a", None, event_time) for event_time in event_times
        ],
    )
    assert row[1:] == (5, 1, 1, 1, 2_000_000, 3_601_000_000, 3_601_000_000)


def test_orphan_detection_compares_foreign_keys_as_strings(report):
    tables = {
        "raw_orders": 2 * [make_order(1, None, 1, user=2, product=8)]
        + [make_order(2, None, 1, user=7, product=None)],
        "streaming_orders": [
            make_stream_order("a", None, None, buyer="", product="007")
        ],
        "raw_customers": [customer("7"), customer("2", email=None)],
        "raw_products": [listed(7)],
    }
    expected = [
        ("item_product", "8", 2),
        ("order_customer", "2", 2),
        ("stream_customer", "", 1),
    ]
    assert report("orphan_references", **tables) == [
        *expected,
        ("stream_product", "007", 1),
    ]


def test_duplicate_order_causes_mismatch_between_fact_and_mart(report):
    orders = [
        make_order(1, "2026-01-09", 3),
        make_order(1, "2026-02-09", 0.01),
        make_order(2, None, 5),
    ]
    rows = report("mart_fact_reconciliation", raw_orders=orders)
    assert rows == [
        (None, 5, 5, 0, True, 0),
        (JAN, 3.01, 3, 0.01, True, 1),
        (FEB, 3.01, 0.01, 3, False, 1),
    ]


def test_failed_values_are_listed_per_check(report):
    rows = report(
        "failed_check_values",
        raw_orders=[order(1, status=" "), order(1, None), *2 * [order(None)]],
    )
    assert rows == [
        ("raw_orders", "order_id", "unique", "1", 2),
        ("stg_orders", "status", "accepted_values", "", 1),
    ]


def test_out_of_range_rows_are_identified_by_key(report):
    tables = {
        "raw_orders": [make_order(7, None, -2)],
        "raw_products": [listed(1, price=-1.0), listed(2, price=0.0)],
    }
    rows = report("failed_range_rows", "table_name row_key failed_value", **tables)
    gold_failures = [
        ("dim_products", "1", -1),
        ("fct_orders", "7", -2),
        ("mart_revenue_by_category", "|toys", -2),
    ]
    assert rows == [*gold_failures, ("stg_products", "1", -1)]


def test_price_audit_uses_catalog_as_of_order_date(report):
    order_dates = ["2026-03-31", RUN_2, RUN_3]
    carts = [
        {"id": n, "userId": 1, "date": order_date, "products": [item(1, 1.0)]}
        for n, order_date in enumerate(order_dates)
    ]
    product_responses = make_responses(
        "products", (RUN_1, [{"id": 1, "price": 1.005}]), (RUN_3, [{"id": 1}])
    )
    tables = {
        "order_responses": make_responses("carts", (RUN_3, carts)),
        "product_responses": product_responses,
    }
    rows = report("order_price_audit", "order_id catalog_date price_gap", **tables)
    assert rows == [(0, None, None), (1, day(RUN_1), -0.01), (2, day(RUN_3), None)]


def test_order_totals_keep_cent_precision_with_large_offsetting_lines(report):
    items = [item(1, price, total=price) for price in (1e15, 0.07, -1e15)]
    rows = report(
        "fct_orders",
        "gross_order_total net_order_total",
        raw_orders=[order(1, items=items)],
    )
    assert rows == [(0.07, 0.07)]
