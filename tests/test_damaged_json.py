"""Fuzz the parsers with randomly corrupted JSON and compare them with Python's parser. All inputs are synthetic."""

from __future__ import annotations

import json
import math
import random
import re

from tests.support import (
    make_event,
    create_df,
    item,
    messages,
    order,
    make_responses,
    collect_sorted_rows,
)
from tillhouse.ingest.entities import ORDERS
from tillhouse.ingest.extract import extract_source_records
from tillhouse.models import silver
from tillhouse.quality.rejects import find_item_problems
from tillhouse.schemas import ORDER_MESSAGES, RAW_ORDERS_SCHEMA, RESPONSES
from tillhouse.streaming.messages import parse_messages

MUTATION_FRAGMENTS = [
    *"{}[]\",:\\ \n\t-+.eE019'xé",
    "",
    "",
    "",
    "null",
    "true",
    "{}",
    "[]",
    '""',
    "],",
    "]}",
    "NaN",
    "\\u0031",
]
VALUES = [
    "null",
    "true",
    "{}",
    "[]",
    '""',
    '"[]"',
    '"{}"',
    '"7"',
    "0",
    "1.50",
    "2E2",
    "1e999",
    '"1e999"',
    "[1]",
    '"x"',
]


class RawNumber(str):
    """The original source text of a JSON number."""


def corrupt_documents(documents, count):
    """Yield JSON copies of the documents with a few characters or entire values randomly mutated."""
    rng = random.Random(1)
    for _ in range(count):
        text = json.dumps(rng.choice(documents))
        for _ in range(rng.randint(0, 2)):
            value_match = rng.choice(
                [*re.finditer(r'(?<=: )(?:"[^"]*"|[\d.]+)|\Z', text)]
            )
            text = (
                text[: value_match.start()]
                + rng.choice(VALUES)
                + text[value_match.end() :]
            )
        for _ in range(rng.randint(0, 2)):
            offset = rng.choice([0, len(text), *rng.choices(range(len(text)), k=8)])
            text = (
                text[:offset]
                + rng.choice(MUTATION_FRAGMENTS)
                + text[offset + rng.randint(0, 1) :]
            )
        yield text


def read(text, parse_number=RawNumber):
    """Parse JSON strictly, returning None if it is invalid."""
    try:
        return json.loads(
            text, parse_int=parse_number, parse_float=parse_number, parse_constant=int
        )
    except ValueError:
        return None


def parse_finite_float(value):
    is_decimal = isinstance(value, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value
    )
    return float(value) if is_decimal and math.isfinite(float(value)) else None


def whole(value):
    if value is None or isinstance(value, dict | list):
        return None
    if not re.fullmatch(r"[+-]?\d+", str(value)):
        raise ValueError(value)
    return int(value)


def expected_message(text):
    body = read(text)
    if not isinstance(body, dict):
        return "not_json_object"
    keys = ("order_id", "customer_id", "product_id", "status")
    *ids, status = (
        body[key] if isinstance(body.get(key), str) else None for key in keys
    )
    if None in ids or body.get("amount") is None:
        return "missing_field"
    amount = parse_finite_float(body["amount"])
    return "bad_amount" if amount is None else (*ids, amount, status)


def expected_lines(text):
    elements = read(text)
    elements = read(elements) if type(elements) is str else elements
    objects = (
        [element if isinstance(element, dict) else {} for element in elements]
        if isinstance(elements, list)
        else []
    )
    return [
        (
            whole(obj.get("id")),
            whole(obj.get("quantity")),
            parse_finite_float(obj.get("price")),
        )
        for obj in objects
    ]


def test_message_parsing_matches_reference(spark):
    bodies = [
        make_event("a1", amount=12.5),
        make_event(7, product_id=1.5, amount="3", note={"amount": [1, "2"]}),
    ]
    texts = list(
        corrupt_documents(
            [
                {key: body[key] for key in body if key != "event_time"}
                for body in bodies
            ],
            10_000,
        )
    )
    parsed_df = parse_messages(create_df(spark, ORDER_MESSAGES, messages(*texts)))
    rows = collect_sorted_rows(
        parsed_df,
        "message_id",
        "reason",
        "order_id",
        "customer_id",
        "product_id",
        "amount",
        "status",
    )
    results = zip(texts, (row[1] or row[2:] for row in rows), strict=True)
    assert [
        (text, result) for text, result in results if result != expected_message(text)
    ][:3] == []


def test_order_item_parsing_and_validation_match_reference(spark):
    arrays = [
        [item(1, 2.5, 3), item(40, 5, 1)],
        [item("2", "1.25", "1", wrap={"id": 9}), None],
    ]
    texts = list(corrupt_documents([*arrays, json.dumps(arrays[0])], 10_000))
    expected = {}
    for order_id, text in enumerate(texts):
        try:
            expected[order_id] = sorted(expected_lines(text), key=repr)
        except ValueError:
            continue
    orders = [order(order_id, items=text) for order_id, text in enumerate(texts)]
    fatal_errors_df = find_item_problems(
        create_df(spark, RAW_ORDERS_SCHEMA, orders)
    ).filter("problem IN ('bad_id', 'bad_quantity')")
    assert {
        order_id for (order_id,) in collect_sorted_rows(fatal_errors_df, "order_id")
    } == set(range(len(texts))) - expected.keys()
    lines_df = silver.order_lines(
        silver.stg_orders(
            create_df(
                spark, RAW_ORDERS_SCHEMA, [orders[order_id] for order_id in expected]
            )
        )
    )
    actual = {order_id: [] for order_id in expected}
    for order_id, *line in collect_sorted_rows(
        lines_df, "order_id", "product_id", "quantity", "unit_price"
    ):
        actual[order_id].append(tuple(line))
    assert [
        (texts[i], actual[i])
        for i in expected
        if sorted(actual[i], key=repr) != expected[i]
    ][:3] == []


def test_response_page_extraction_matches_reference(spark):
    page = {
        "total": 2,
        "carts": [{"id": 1, "note": "{a}"}, "{}", {"id": "2", "products": [item(3)]}],
        "skip": 0,
    }
    texts = list(corrupt_documents([page], 10_000))
    pages_df = create_df(
        spark,
        RESPONSES,
        make_responses("carts", *(("2026-04-01", text) for text in texts)),
    )
    actual = [[] for _ in texts]
    for response_id, _, record in collect_sorted_rows(
        extract_source_records(pages_df, ORDERS), "response_id", "position", "record"
    ):
        actual[response_id].append(read(record))

    def expected_records(text):
        body = read(text)
        elements = body.get("carts") if isinstance(body, dict) else None
        return (
            [element for element in elements if isinstance(element, dict)]
            if isinstance(elements, list)
            else []
        )

    assert [
        pair
        for pair in zip(texts, actual, strict=True)
        if pair[1] != expected_records(pair[0])
    ][:3] == []
