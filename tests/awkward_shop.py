"""A small retail dataset in which nearly every row is an edge case. All records are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta

from tests.support import (
    customer,
    make_event,
    item,
    messages,
    utc_timestamp,
    order,
    make_responses,
)

_ORDER_ITEMS = [
    item(1, 19.99, 3, total=59.97, discountPercentage=12.5),
    item(2, 0.05, 1, total=0.05, discountPercentage=50),
]
_EMPTY_OR_INVALID_ITEMS = [None, "[]", "null", " ", '[{"id": 1', '{"id": 1}']

RAW_ORDERS = [
    *(
        order(
            100 + n,
            1 + n % 3,
            f"2025-{1 + n % 12:02d}-{1 + n:02d}",
            [*_ORDER_ITEMS, item(3 + n % 2)],
        )
        for n in range(14)
    ),
    order(1, 1, "2026-01-31T23:59:59.999999", _ORDER_ITEMS, " Shipped "),
    order(1, 1, "2026-01-31T23:59:59.999999", _ORDER_ITEMS, " Shipped "),
    order(1, 2, "2026-02-01", [item(1, total=9.0)], "RETURNED"),
    order(
        2,
        7,
        None,
        [
            item("2", "1.005", "1", total="1.005"),
            item(99, "n/a", 2),
            5,
            None,
            item(None),
        ],
        None,
    ),
    order(
        3,
        7,
        "2026-02-02",
        json.dumps(json.dumps([item(1, -4.0, 2, discountPercentage=120)])),
        "lost",
    ),
    order(
        4,
        8,
        "2026-02-03",
        [item(3, 5.0, 0, total=0), item(3, 5.0, -1, total=-5, extra={"id": 4})],
        "",
    ),
    order(5, 9, "2026-03-01", [item({"id": 1}, [1], 1), {"ID": 1}], "cancelled"),
    *(
        order(6 + n, 9, "2026-03-02", items_json)
        for n, items_json in enumerate(_EMPTY_OR_INVALID_ITEMS)
    ),
    order(None, 1, "2026-03-03", [item("x", 1.0, 1.5)]),
    order(20, None, "2026-03-03", [item(1)]),
]

RAW_PRODUCTS = [
    (1, "\tLamp ", 19.99, "Bright\n", " LIGHTS　", "a.jpg"),
    (1, "Lamp", 18.0, "Bright", "lights", "a.jpg"),
    (1, None, 1.0, None, None, None),
    (2, "Bulb", -1.0, None, "", None),
    (3, "Shade", None, "", None, " b.jpg"),
    (4, "Unsold", float("nan"), "Élan", "ÉCRANS", None),
    (5, "Twin", 0.0, None, "lights", None),
    (5, "Twin", 0.0, None, "lights", None),
    (None, "Nameless", 1.0, None, "lights", None),
]

_SHARED_CUSTOMER_FIELDS = {
    "city": "port-elm",
    "country": " veld ",
    "date_of_birth": "1969-12-31T23:00",
    "gender": "MALE",
}

RAW_CUSTOMERS = [
    customer(
        "1",
        first_name="élo-ru",
        last_name="o'VEK",
        registered_at="2024-01-01",
        phone="(555) 01",
        **_SHARED_CUSTOMER_FIELDS,
    ),
    customer("1", first_name="Older", last_name="One", registered_at="2023-01-01"),
    customer("1", first_name="Newest", registered_at="2025-01-01", email=None),
    customer(
        "2",
        first_name="elo-ru",
        last_name="o'vek",
        phone="555-01",
        email=" Shared@shop.example",
        **_SHARED_CUSTOMER_FIELDS,
    ),
    customer(
        "3",
        first_name="B",
        registered_at="2026-05-01",
        email="shared@shop.example",
        phone="000",
    ),
    customer(
        "3",
        first_name="A",
        registered_at="2026-05-01",
        email="shared@shop.example",
        phone="000",
    ),
    customer(
        "07",
        first_name="",
        last_name=" ",
        email="",
        gender="robot",
        city="",
        phone="000",
    ),
    customer("8", email="", date_of_birth="2030-01-01"),
    customer(None),
]

_INGESTED_AT = utc_timestamp("2026-03-20T10:30")

STREAMING_ORDERS = [
    ("a", "1", "1", 10.005, "pending", _INGESTED_AT - timedelta(hours=2), _INGESTED_AT),
    (
        "a",
        "1",
        "1",
        10.005,
        "pending",
        _INGESTED_AT - timedelta(hours=2),
        _INGESTED_AT + timedelta(days=1),
    ),
    (
        "a",
        "1",
        "1",
        10.005,
        " CONFIRMED",
        _INGESTED_AT - timedelta(hours=1),
        _INGESTED_AT,
    ),
    ("b", "guest", "007", 0.0, None, _INGESTED_AT + timedelta(minutes=5), _INGESTED_AT),
    ("c", "", "", -3.0, "cancelled", None, _INGESTED_AT + timedelta(hours=3)),
    ("d", "2", "2", 1e12, "", _INGESTED_AT, _INGESTED_AT),
]

ORDER_MESSAGES = 2 * messages(
    make_event("a", "2026-04-01T11:00:00"),
    make_event("a", "2026-04-01T13:00:00+02:00"),
    make_event("a", "2026-04-01T12:00:00Z", status=" Confirmed"),
    make_event("a", "2026-04-01T12:00:00.000001", status="cancelled"),
    make_event(
        "b", "2026-04-01T11:30:00", product_id=2, amount="0.005", status="confirmed"
    ),
    make_event(
        "b", "2026-04-01T12:30:00.000001", customer_id="2", amount=-1, status=None
    ),
    make_event("c", "2026-03-29T23:45:00", product_id="001"),
    make_event("c", "2026-03-30T00:15:00", product_id="001", status="confirmed"),
    make_event("d", status="confirmed", note={"order_id": "e"}),
    make_event("", status=["pending"]),
    make_event("e", amount="12,50"),
    make_event("e", amount=None),
    make_event(True),
    make_event("e", "yesterday"),
    json.dumps(make_event("e")) + " and more",
    "[]",
    "",
    b"\xff{}",
)


def _cart(
    order_id: object,
    user_id: object = 1,
    order_date: str | None = "2026-04-02",
    **overrides: object,
) -> dict:
    return {
        "id": order_id,
        "userId": user_id,
        "date": order_date,
        "products": _ORDER_ITEMS,
        **overrides,
    }


ORDER_RESPONSES = make_responses(
    "carts",
    (
        "2026-04-01",
        [
            _cart(1, "2", "2026-04-01T01:00:00+02:00"),
            _cart(30),
            _cart(30, 2, None),
            "skipped",
        ],
    ),
    ("2026-04-01", '{"carts": [{"id": 31'),
    (
        "2026-04-03",
        [_cart(2, products=None), _cart(None), _cart(32, None, channel="app")],
    ),
    ("2026-04-04", []),
    (
        "2026-04-05",
        [
            _cart("100", products=[item(1, 1.0)]),
            _cart(30, products={"id": 1}),
            _cart(33),
            _cart(33),
        ],
    ),
    ("2026-04-05", '{"error": "busy"}'),
    ("2026-04-05", "<html>"),
)

PRODUCT_RESPONSES = make_responses(
    "products",
    (
        "2026-04-01",
        [
            {"id": 1, "price": 20, "category": "Lights", "rating": {"rate": 1}},
            {"id": 2, "price": None},
        ],
    ),
    (
        "2026-04-02",
        [
            {"id": 1, "price": "20", "category": " lights", "rating": 4},
            {"id": 6, "title": "New"},
        ],
    ),
    ("2026-04-03", []),
    (
        "2026-04-04",
        [
            {"id": 1, "price": 21.5},
            {"id": 1, "price": 22},
            {"id": 2, "price": 1},
            {"title": "No id"},
        ],
    ),
    ("2026-04-05", [{"id": 1, "price": 20, "category": "Lights", "tags": ["a"]}]),
)


def _profile(customer_id: str | None, city: str, registered_at: str | None) -> dict:
    details = {
        "location": {"city": city, "postcode": 1},
        "registered": {"date": registered_at},
    }
    return {"login": {"uuid": customer_id}, "email": f"{city}@shop.example", **details}


CUSTOMER_RESPONSES = make_responses(
    "results",
    (
        "2026-04-01",
        [
            _profile("1", "older", "2020-01-01T00:00:00Z"),
            _profile("2", "tied", None),
            {},
        ],
    ),
    (
        "2026-04-04",
        [
            _profile("1", "equal", "2024-01-01T01:00:00+01:00"),
            _profile("40", "new", None),
        ],
    ),
    ("2026-04-05", [_profile("1", " padded\t", None), _profile(None, "nowhere", None)]),
)

TABLES = {
    "raw_orders": RAW_ORDERS,
    "raw_products": RAW_PRODUCTS,
    "raw_customers": RAW_CUSTOMERS,
    "streaming_orders": STREAMING_ORDERS,
    "order_messages": ORDER_MESSAGES,
    "order_responses": ORDER_RESPONSES,
    "product_responses": PRODUCT_RESPONSES,
    "customer_responses": CUSTOMER_RESPONSES,
}
