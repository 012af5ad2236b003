"""Tests for the business rules of the silver and gold models, using synthetic data."""

from __future__ import annotations

import json

import pytest

from tests.support import (
    customer,
    day,
    create_df,
    item,
    utc_timestamp,
    order,
    collect_sorted_rows,
)
from tillhouse.models import gold, silver
from tillhouse.operators.stages import cached
from tillhouse.schemas import (
    RAW_CUSTOMERS_SCHEMA,
    RAW_ORDERS_SCHEMA,
    RAW_PRODUCTS_SCHEMA,
)


def stage_orders(spark, *rows):
    return silver.stg_orders(create_df(spark, RAW_ORDERS_SCHEMA, rows))


def stage_products(spark, *rows):
    return silver.stg_products(create_df(spark, RAW_PRODUCTS_SCHEMA, rows))


def stage_customers(spark, *rows):
    return silver.stg_customers(create_df(spark, RAW_CUSTOMERS_SCHEMA, rows))


def test_stg_orders_drops_null_ids_and_keeps_duplicates(spark):
    month_end_order = order(1, 1, "2026-01-31T23:59:59", None, " SHIPPED\t")
    staged_df = stage_orders(
        spark,
        month_end_order,
        month_end_order,
        order(2, None),
        order(None, 1),
        order(3, 1, None, "oops", None),
    )
    assert collect_sorted_rows(staged_df.drop("loaded_at")) == [
        (1, 1, day("2026-01-31"), "shipped", None),
        (1, 1, day("2026-01-31"), "shipped", None),
        (3, 1, None, None, "oops"),
    ]


def test_stg_orders_uses_given_load_timestamp(spark):
    loaded_at = utc_timestamp("2026-04-05T06:00")
    assert collect_sorted_rows(
        silver.stg_orders(create_df(spark, RAW_ORDERS_SCHEMA, [order(1)]), loaded_at),
        "loaded_at",
    ) == [(loaded_at,)]


def test_stg_products_deduplicates_to_first_cleaned_row_in_sort_order(spark):
    staged_df = stage_products(
        spark,
        {"product_id": 1, "title": None, "price": 1.0},
        {"product_id": 1, "title": " b", "price": 2.0},
        {"product_id": 1, "title": "a ", "price": float("nan")},
        {"product_id": 1, "title": "a", "price": 4.0},
        {"title": "no id"},
    )
    assert collect_sorted_rows(staged_df, "product_id", "title", "price") == [
        (1, "a", 4.0)
    ]


def test_stg_customers_keeps_latest_profile_with_non_null_email(spark):
    staged_df = stage_customers(
        spark,
        customer("1", first_name="undated"),
        customer("1", first_name="zed", last_name="x", registered_at="2025-01-01"),
        customer("1", first_name=" abe", last_name="x", registered_at="2025-01-01"),
        customer("1", first_name="mailless", registered_at="2026-01-01", email=None),
        customer("01", first_name="solo", email=" "),
    )
    assert collect_sorted_rows(staged_df, "customer_id", "full_name", "email") == [
        ("01", None, ""),
        ("1", "Abe X", "1@shop.example"),
    ]


@pytest.mark.parametrize(
    "products",
    [None, "", "null", "[]", '{"id": 1}', '[{"id": 1}', '[{"id": 1}] x', '"5"'],
)
def test_missing_empty_or_invalid_item_array_yields_no_order_lines(spark, products):
    assert (
        silver.order_lines(stage_orders(spark, order(1, items=products))).count() == 0
    )


def test_items_parse_consistently_across_json_formats(spark):
    numeric_items = [item(7, 2.5, 2, total=5, discountPercentage=10)]
    quoted_items = [
        item("7", "2.5", "2", total="5", discountPercentage="10", extra={"id": 8})
    ]
    payloads = [
        numeric_items,
        quoted_items,
        json.dumps(json.dumps(numeric_items)),
        f"\n{json.dumps(numeric_items, indent=2)} ",
    ]
    lines = silver.order_lines(
        stage_orders(spark, *(order(1, items=payload) for payload in payloads))
    )
    columns = (
        "product_id",
        "quantity",
        "unit_price",
        "line_total",
        "discount_pct",
        "discounted_line_total",
    )
    assert collect_sorted_rows(lines, *columns) == 4 * [(7, 2, 2.5, 5.0, 10.0, 4.5)]


def test_unparseable_values_become_null_without_dropping_order_lines(spark):
    items = [
        item(1, "n/a"),
        item(2, True),
        item([3], 1.0),
        item(4, 1.0, None),
        5,
        '{"id": 6}',
        {"ID": 7},
    ]
    lines = silver.order_lines(stage_orders(spark, order(1, items=items)))
    assert collect_sorted_rows(
        lines, "product_id", "unit_price", "discounted_line_total"
    ) == [
        *3 * [(None, None, None)],
        (None, 1.0, 1.0),
        (1, None, None),
        (2, None, None),
        (4, 1.0, None),
    ]


@pytest.mark.parametrize(
    "bad",
    [
        item("sku-9"),
        item(1.0),
        item(True),
        item(""),
        item("[1]"),
        item(1, quantity=1.5),
    ],
)
def test_non_integer_product_id_or_quantity_raises(spark, bad):
    with pytest.raises(Exception, match="is no whole number"):
        silver.order_lines(stage_orders(spark, order(1, items=[bad]))).collect()


def test_dim_customers_joins_on_exact_string_id_and_computes_age_by_calendar_year(
    spark,
):
    profiles = [
        customer("7", date_of_birth="2000-12-31", registered_at="2025-12-31T23:00"),
        customer("07"),
    ]
    orders = stage_orders(
        spark,
        order(1, 7, "2025-05-05"),
        order(1, 7, "2025-06-06"),
        order(2, 7, None),
        order(3, 8),
    )
    dim_df = gold.dim_customers(
        stage_customers(spark, *profiles), orders, as_of=day("2026-01-01")
    )
    columns = (
        "customer_id",
        "age_years",
        "days_since_registration",
        "total_orders",
        "latest_order_date",
    )
    assert collect_sorted_rows(dim_df, *columns) == [
        ("07", None, None, 0, None),
        ("7", 26, 1, 2, day("2025-06-06")),
    ]


def test_unsold_product_has_zero_totals_and_null_averages(spark):
    items = [item(1, 1.0, 2, discountPercentage=50), item(1, 2.01)]
    lines = silver.order_lines(stage_orders(spark, order(1, items=items)))
    dim_df = gold.dim_products(
        stage_products(spark, {"product_id": 1}, {"product_id": 2}), lines
    )
    total_cols = ("orders_containing_product", "total_units_sold", "total_revenue")
    avg_cols = ("avg_selling_price", "avg_discount_pct")
    assert collect_sorted_rows(dim_df, *total_cols, *avg_cols) == [
        (0, 0, 0.0, None, None),
        (1, 3, 3.01, 1.51, 50.0),
    ]


def test_fct_orders_aggregates_lines_across_duplicate_order_ids(spark):
    orders = stage_orders(
        spark,
        order(
            1,
            1,
            "2026-01-04",
            [item(1, 10.0, total=10, discountPercentage=10)],
            "shipped",
        ),
        order(1, 2, "2026-01-10", [item(1, 5.0, total=5)], "returned"),
        order(2, 1, None, [], None),
    )
    facts = gold.fct_orders(
        orders,
        silver.order_lines(orders),
        stage_customers(spark, customer("1", city="elm")),
    )
    columns = (
        "order_day_of_week",
        "status_group",
        "total_line_items",
        "net_order_total",
        "total_discount_amount",
    )
    assert collect_sorted_rows(facts, *columns, "customer_city") == [
        (None, "in_progress", None, None, None, "Elm"),
        (1, "completed", 2, 14.0, 1.0, "Elm"),
        (7, "failed", 2, 14.0, 1.0, None),
    ]


def test_revenue_mart_keeps_null_month_and_handles_division_by_zero(spark):
    orders = stage_orders(
        spark,
        order(1, 1, "2026-01-02", [item(1, 1.0), item(9, 2.0)]),
        order(2, 1, "2026-02-02", [item(1, 5.0, 1), item(1, 5.0, -1)]),
        order(3, 1, None, [item(1, 3.0, 2)]),
    )
    products = stage_products(spark, {"product_id": 1, "category": "Toys"})
    items = silver.int_order_items(silver.order_lines(orders), products)
    mart = gold.sort_for_report(gold.mart_revenue_by_category(items))
    report_rows = mart.select(
        "month", "product_category", "revenue_per_unit", "pct_of_monthly_revenue"
    ).collect()
    assert report_rows == [
        (2, "toys", None, None),
        (1, "unknown", 2.0, 66.67),
        (1, "toys", 1.0, 33.33),
        (None, "toys", 3.0, 100.0),
    ]


def test_model_does_not_unpersist_cached_input(spark):
    with cached(create_df(spark, RAW_ORDERS_SCHEMA, [order(1)])) as raw_orders:
        silver.stg_orders(raw_orders)
        assert raw_orders.storageLevel.useMemory
