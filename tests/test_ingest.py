"""Tests for landing API responses and loading bronze tables. All customer data and malformed responses are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests import awkward_shop
from tests.support import (
    JSON_INJECTION_SUFFIXES,
    assert_same_rows,
    day,
    create_df,
    utc_timestamp,
    order,
    make_responses,
    collect_sorted_rows,
)
from tillhouse.ingest import bronze
from tillhouse.ingest.entities import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.ingest.extract import extract
from tillhouse.models import silver
from tillhouse.periods import or_today
from tillhouse.schemas import RAW_ORDERS_SCHEMA, RESPONSES

FIRST, SECOND = "2026-04-01", "2026-04-02"


def land(zone, entity, run_date, *pages):
    rows = make_responses(entity.array_key, *((run_date, page) for page in pages))
    extract(create_df(zone.spark, RESPONSES, rows), entity, zone, day(run_date))


def landed(zone, entity, run_date):
    paths = Path(zone.folder(entity.name, day(run_date))).glob("part-*")
    return [
        json.loads(line)
        for path in sorted(paths)
        for line in path.read_text().splitlines()
    ]


def test_extract_preserves_records_and_skips_malformed_responses(zone):
    record = {
        "id": "1",
        "note": 'two\nlines "é"',
        "coupon": None,
        "products": [{"price": 1.5, "tags": {"a": []}}],
    }
    pretty_json = json.dumps(
        {"total": 2, "carts": [record, 5, '{"id": 2}', record]}, indent=2
    )
    land(
        zone,
        ORDERS,
        FIRST,
        pretty_json,
        '{"carts": [{"id": 3}',
        '{"Carts": [{"id": 4}]}',
        '{"carts": {"id": 5}}',
        "<p>",
    )
    assert landed(zone, ORDERS, FIRST) == [record, record]


def test_trailing_text_after_response_body_or_item_array_yields_no_rows(spark, zone):
    land(
        zone,
        ORDERS,
        FIRST,
        *('{"carts": [{"id": 1}]}' + suffix for suffix in JSON_INJECTION_SUFFIXES),
    )
    assert landed(zone, ORDERS, FIRST) == []
    orders = create_df(
        spark,
        RAW_ORDERS_SCHEMA,
        [order(1, items='[{"id": 1}]' + suffix) for suffix in JSON_INJECTION_SUFFIXES],
    )
    assert silver.order_lines(silver.stg_orders(orders)).count() == 0


def test_extract_and_load_preserve_numeric_literals(zone, warehouse):
    numbers = "1e999,0.12345678901234567891,1.50,-0,-0.0,0.0,1E2,0.0001,12345678.5,9999999.99999999,1.0,10,2.25"
    record = f'{{"id":1,"note":"1.50, 2.50]","products":[{numbers},{{"price":1.10}}]}}'
    land(zone, ORDERS, FIRST, f'{{"carts": [1.50, {record}], "took": 0.10}}')
    land(zone, PRODUCTS, FIRST, '{"products": [{"title": 1.50, "price": 2.50}]}')
    assert collect_sorted_rows(zone.read(ORDERS.name, day(FIRST)), "record") == [
        (record,)
    ]
    bronze.load_bronze(zone, warehouse, day(FIRST), [ORDERS, PRODUCTS])
    assert collect_sorted_rows(warehouse.table("raw_orders"), "products") == [
        (f'[{numbers},{{"price":1.10}}]',)
    ]
    assert collect_sorted_rows(warehouse.table("raw_products"), "title", "price") == [
        ("1.50", 2.5)
    ]


def test_extract_flattens_customer_fields_to_strings(zone):
    page = '{"results": [{"login": {"uuid": 7}, "phone": 1.50, "name": "flat", "location": {"city": " É ", "x": 1}}]}'
    land(zone, CUSTOMERS, FIRST, page)
    non_null_fields = {"customer_id": "7", "phone": "1.50", "city": " É "}
    assert landed(zone, CUSTOMERS, FIRST) == [
        dict.fromkeys(CUSTOMERS.flatten) | non_null_fields
    ]


def test_extract_rerun_overwrites_only_its_run_date(zone):
    land(zone, ORDERS, FIRST, [{"id": 1}])
    land(zone, ORDERS, SECOND, [{"id": 2}])
    land(zone, ORDERS, SECOND, [{"id": 3}])
    assert (landed(zone, ORDERS, FIRST), landed(zone, ORDERS, SECOND)) == (
        [{"id": 1}],
        [{"id": 3}],
    )


def test_run_date_defaults_to_today(spark, zone, warehouse):
    today = or_today(None).isoformat()
    extract(
        create_df(
            spark,
            RESPONSES,
            make_responses("carts", (today, [{"id": 1}]), (FIRST, [{"id": 2}])),
        ),
        ORDERS,
        zone,
    )
    assert bronze.load_bronze(zone, warehouse, entities=[ORDERS]) == {"raw_orders": 1}


def test_load_casts_orders_to_bronze_schema(zone, warehouse):
    records = [
        {
            "id": "1",
            "userId": 2,
            "date": "2026-04-01T01:00:00+02:00",
            "products": [{"id": 3}],
            "status": "paid",
        },
        {"id": 2, "date": "2026-04-01", "products": "[1]"},
        {"products": None},
    ]
    land(zone, ORDERS, FIRST, records)
    assert bronze.load_bronze(zone, warehouse, day(FIRST), [ORDERS]) == {
        "raw_orders": 3
    }
    assert collect_sorted_rows(
        warehouse.table("raw_orders").select("*", bronze.item_count())
    ) == [
        (None, None, None, "[]", "unknown", 0),
        (1, 2, utc_timestamp("2026-03-31T23:00"), '[{"id":3}]', "unknown", 1),
        (2, None, utc_timestamp("2026-04-01"), '"[1]"', "unknown", None),
    ]


@pytest.mark.parametrize(
    "misfit",
    [{"id": "x"}, {"id": 1.5}, {"price": "n/a"}, {"price": True}, {"title": {"a": 1}}],
)
def test_failed_load_leaves_table_unchanged(zone, warehouse, misfit):
    land(
        zone,
        PRODUCTS,
        FIRST,
        [{"id": 1, "price": "2.5", "title": "{new}", "rating": {"rate": 5}}],
    )
    land(zone, PRODUCTS, SECOND, [{"id": 2}, misfit])
    bronze.load_bronze(zone, warehouse, day(FIRST), [PRODUCTS])
    with pytest.raises(Exception, match=f"{next(iter(misfit))} is no"):
        bronze.load_bronze(zone, warehouse, day(SECOND), [PRODUCTS])
    assert collect_sorted_rows(
        warehouse.table("raw_products"), "product_id", "title", "price"
    ) == [(1, "{new}", 2.5)]


def test_load_fails_when_landing_partition_is_missing(zone, warehouse):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        bronze.load_bronze(zone, warehouse, day(FIRST))


def test_load_accepts_external_json_array_file(zone, warehouse):
    landing_dir = Path(zone.folder("products", day(FIRST)))
    landing_dir.mkdir(parents=True)
    (landing_dir / "products.json").write_text(
        json.dumps([{"id": 1, "title": "A"}, {"id": 2}], indent=2)
    )
    bronze.load_bronze(zone, warehouse, day(FIRST), [PRODUCTS])
    assert collect_sorted_rows(
        warehouse.table("raw_products"), "product_id", "title"
    ) == [(1, "A"), (2, None)]


def test_reloading_run_date_preserves_other_partitions(spark, zone, tmp_path):
    history = bronze.BronzeHistory(spark, str(tmp_path / "history"))
    for run_date in (FIRST, SECOND):
        land(zone, ORDERS, run_date, [{"id": 1}])
        history.load(zone, day(run_date))
    first_partition_dirs = history.table.folders()[day(FIRST)]
    land(zone, ORDERS, SECOND, [])
    history.load(zone, day(SECOND))
    assert history.table.folders() == {day(FIRST): first_partition_dirs}
    assert collect_sorted_rows(history.table.read(), "run_date", "order_id") == [
        (day(FIRST), 1)
    ]


def test_json_lines_round_trip_preserves_values(spark, warehouse, tmp_path):
    orders = create_df(
        spark, RAW_ORDERS_SCHEMA, [*awkward_shop.RAW_ORDERS, (None,) * 5]
    )
    bronze.export_json_lines(orders, str(tmp_path / "export"))
    assert (
        bronze.load_json_lines(str(tmp_path / "export"), warehouse, "raw_orders")
        == orders.count()
    )
    assert_same_rows(warehouse.table("raw_orders"), orders)
