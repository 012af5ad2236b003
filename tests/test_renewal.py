"""Tests that a daily incremental refresh of the gold layer matches a full rebuild. All customer data is synthetic."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_same_rows,
    customer,
    day,
    item,
    order,
    make_responses,
    write_dataset,
)
from tillhouse.incremental import daily
from tillhouse.models import gold, silver
from tillhouse.plans.build import build_models, build_scratch_warehouse
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import TABLE_TO_LAYER


def cart(order_id, user_id, order_date, *items):
    return {"id": order_id, "userId": user_id, "date": order_date, "products": items}


def profile(customer_id, city):
    return {
        "login": {"uuid": customer_id},
        "email": f"{customer_id}@shop.example",
        "location": {"city": city},
    }


SHOP = {
    "raw_orders": [
        order(
            1, 1, "2026-01-05", [item(1, 0.125), item(3, 2.5, discountPercentage=10)]
        ),
        order(1, 2, "2026-02-05", [item(1, 0.005)]),
        order(2, 1, "2026-03-05", [item(2, 1e40), item(3)]),
        order(3, 3, None, [item(2, 1e20), item(3), item(3)]),
        order(4, 4, "2026-02-01", [item(1), item(None)]),
        order(5, 5, "2026-02-02", [item(1)]),
    ],
    "raw_products": [
        {"product_id": 1, "category": "toys"},
        {"product_id": 2, "category": "books"},
    ],
    "raw_customers": [
        customer(customer_id, city="old", date_of_birth="1990-05-01")
        for customer_id in ("1", "2", "4", "04", "5")
    ],
    "order_responses": make_responses(
        "carts",
        (
            "2026-04-01",
            [cart(1, 4, "2026-01-20", item(2), item(2, 0.333)), cart(6, 2, None)],
        ),
        ("2027-01-02", [cart(2, 1, "2026-01-02"), cart(6, 4, "2026-12-31", item(3))]),
    ),
    "product_responses": make_responses(
        "products",
        ("2026-04-01", [{"id": 1, "category": "books"}]),
        ("2027-01-02", [{"id": 3, "category": "toys"}]),
    ),
    "customer_responses": make_responses(
        "results",
        ("2026-04-01", [profile("5", None), profile("guest", "far")]),
        ("2027-01-02", [profile("3", "late"), profile("04", "other")]),
    ),
}


@pytest.fixture
def shop(spark, tmp_path):
    """Return a daily merge job and its fully built warehouse."""
    dataset = Dataset(spark, write_dataset(tmp_path / "input", **SHOP))
    warehouse = build_scratch_warehouse(dataset, TABLE_TO_LAYER)
    landing_zone = LandingZone(spark, str(tmp_path / "landing"), "gzip")
    return daily.DailyMerge(dataset, landing_zone, warehouse, is_built=True), warehouse


def assert_matches_full_rebuild(job, warehouse, as_of):
    orders_df = job.orders.read()
    lines_df = silver.order_lines(orders_df)
    loaded_at_expr = "now() AS loaded_at"
    customers_df, products_df = (
        merge_target.table.read().selectExpr("*", loaded_at_expr)
        for merge_target in (job.customers, job.products)
    )
    expected_tables = {
        "dim_customers": gold.dim_customers(customers_df, orders_df, as_of),
        "dim_products": gold.dim_products(products_df, lines_df),
        "fct_orders": gold.fct_orders(orders_df, lines_df, customers_df),
        "mart_revenue_by_category": gold.mart_revenue_by_category(
            silver.int_order_items(lines_df, products_df)
        ),
    }
    for name, expected_df in expected_tables.items():
        assert_same_rows(
            warehouse.table(name).drop("loaded_at"), expected_df.drop("loaded_at")
        )


def test_each_incremental_run_matches_full_rebuild(shop):
    job, warehouse = shop
    for run_date in map(day, ("2026-04-01", "2027-01-02")):
        job.run(run_date)
        assert_matches_full_rebuild(job, warehouse, run_date)


def test_run_matches_full_rebuild_after_failure_or_external_gold_overwrite(
    shop, monkeypatch
):
    job, warehouse = shop

    def simulate_failure(*_):
        raise RuntimeError("halfway")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="halfway"):
        patch.setattr(daily, "renewed_facts", simulate_failure)
        job.run(day("2026-04-01"))
    job.run(day("2026-04-01"))
    assert_matches_full_rebuild(job, warehouse, day("2026-04-01"))
    build_models(warehouse, ["fct_orders"])
    job.run(day("2027-01-02"))
    assert_matches_full_rebuild(job, warehouse, day("2027-01-02"))
