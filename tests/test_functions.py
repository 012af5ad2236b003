"""Test the string, numeric, timestamp, JSON and money expressions. All malformed inputs are synthetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

import pytest
from pyspark.sql.functions import count

from tests.support import evaluate, create_df, utc_timestamp, collect_sorted_rows
from tillhouse.functions import json_values, scalars, text
from tillhouse.functions.money import Money
from tillhouse.functions.sql_text import literal, literal_table
from tillhouse.models.items import discounted_total


def check(spark, sql, cases):
    assert dict(zip(cases, evaluate(spark, sql, cases), strict=True)) == cases


def to_cents(amount):
    return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


def make_json_field(key):
    return json_values.JsonField("value", f"from_json(value, '{key} string')", key)


def test_trim_whitespace_handles_unicode(spark):
    check(
        spark,
        text.trim_whitespace("value"),
        {"\t a  b　\r\n": "a  b", " ": "", "​a": "​a", None: None},
    )


def test_normalize_code_lowercases_unicode(spark):
    check(spark, text.normalize_code("value"), {" ÉCRAN\n": "écran", "ДОМ": "дом"})


def test_title_case_capitalizes_after_delimiters_but_not_apostrophes(spark):
    cases = {
        "élo-ru o'VEK": "Élo-Ru O'vek",
        "\tANNA  o'NEIL 3rd\n": "Anna  O'neil 3rd",
        "a b\tc": "A B\tC",
        "(st.)--x": "(St.)--X",
        "ÉLODIE øSTER иВАН": "Élodie Øster Иван",
        "": "",
        None: None,
    }
    check(
        spark,
        text.to_title_case("value"),
        cases
        | {f"a{delimiter}b": f"A{delimiter}B" for delimiter in text.WORD_DELIMITERS},
    )


def test_parse_integer_accepts_only_plain_integers(spark):
    invalid_cases = dict.fromkeys(["3.0", "1e3", " 1", "1\n", "", "true", "9" * 19])
    check(spark, scalars.parse_integer("value"), {"007": 7, "-2": -2} | invalid_cases)


def test_parse_finite_double_accepts_only_decimal_notation(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "12,50", "1d", "0x1p3", " 1", ""]
    )
    check(
        spark,
        scalars.parse_finite_double("value"),
        {"1.50": 1.5, "-.5": -0.5, "1E3": 1000.0} | invalid_cases,
    )


def test_timestamps_without_offset_default_to_utc(spark):
    noon_inputs = [
        "2026-04-01T12:00:00",
        "2026-04-01T12:00Z",
        "2026-04-01T17:30:00+05:30",
        "20260401T110000-0100",
    ]
    invalid_cases = dict.fromkeys(
        ["2026-04-01", "2026", "2026-02-30T00:00:00", "2026-04-01T25:00:00", "now", ""]
    )
    fractional_case = {
        "1969-12-31T23:59:59,000001": utc_timestamp("1969-12-31T23:59:59.000001")
    }
    check(
        spark,
        scalars.parse_iso_timestamp("value"),
        dict.fromkeys(noon_inputs, utc_timestamp("2026-04-01T12:00"))
        | fractional_case
        | invalid_cases,
    )


def test_conversion_error_includes_input_value(spark):
    sql = scalars.require_converted(scalars.parse_integer("value"), "value", "no id")
    check(spark, sql, {"1": 1, None: None})
    with pytest.raises(Exception, match="no id: abc"):
        evaluate(spark, sql, ["abc"])


def test_parse_strict_accepts_exactly_one_json_value(spark):
    invalid_inputs = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]}',
        "{'a': 1}",
        '[{"a": 1}]',
        "",
        None,
    ]
    parsed = json_values.parse_strict("value", "struct<a: int>")
    check(spark, f"{parsed}.a", {' {"a": 1}\n': 1} | dict.fromkeys(invalid_inputs))


def test_extract_objects_returns_null_for_non_objects(spark):
    cases = {
        '[{"a":\n1}, 2, null, "x", [{}]]': ['{"a":1}', None, None, None, None],
        '["{}", "\\u007b}", {"a": "{"}]': [None, None, '{"a":"{"}'],
        "[]": [],
        "{}": None,
    }
    check(spark, json_values.extract_objects("value"), cases)
    check(
        spark,
        json_values.extract_objects("value", "a"),
        {'{"a": ["{}", {}]}': [None, "{}"], '{"A": []}': None},
    )


def test_string_or_number_preserves_source_text(spark):
    numbers = ["1.50", "1e3", "-0", "0", "1e999", "12345678901234567890123"]
    cases = {f'{{"b": "1 \\" 2", "a": {number}}}': number for number in numbers}
    cases |= {
        f'{{"a": "{content}"}}': content
        for content in ["true", "{}", "[1]", "1.50", ""]
    }
    cases |= {f'{{"a": {other}}}': None for other in ["true", "{}", "[1]", "null"]}
    check(spark, make_json_field("a").string_or_number(), cases)


def test_json_field_preserves_json_type(spark):
    values = ["[1]", '"[1]"', '"x"', "5", '"5"', "{}"]
    check(
        spark,
        make_json_field("a").json(),
        {f'{{"a": {value}}}': value for value in values},
    )
    check(
        spark,
        make_json_field("a").scalar(),
        {'{"a": "[1]"}': "[1]", '{"a": [1]}': None, '{"a": true}': "true"},
    )


def test_json_type_names(spark):
    cases = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "true": "boolean",
        "[]": "array",
        "{}": "object",
    }
    check(
        spark,
        json_values.type_name("parse_json(value)"),
        cases | {"null": "null", '"[]"': "string"},
    )


def test_literals_escape_quotes_and_backslashes(spark):
    unescaped = 'it\'s \\n "so" ${x}'
    assert evaluate(spark, literal(unescaped), [None]) == [unescaped]
    assert collect_sorted_rows(
        literal_table(spark, "a string, b bigint", [(unescaped, None)])
    ) == [(unescaped, None)]


def test_discounted_totals_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    lines = [
        ("1.005", 1, "0"),
        ("0.05", 1, "50"),
        ("0.05", -1, "50"),
        ("2.675", 1, "0"),
        ("99999999.99", 999, "12.5"),
    ]
    for _ in range(5000):
        lines.append(
            (
                f"{rng.randint(-99, 9999) / 100}",
                rng.randint(0, 9),
                f"{rng.randint(0, 240) / 2}",
            )
        )
    rows = [
        (i, float(price), quantity, float(discount))
        for i, (price, quantity, discount) in enumerate(lines)
    ]
    totals_df = create_df(
        spark, "place bigint, price double, units bigint, off double", rows
    ).selectExpr("place", discounted_total("price", "units", "off"))
    expected = [
        to_cents(Decimal(price) * quantity * (100 - Decimal(discount)) / 100)
        for price, quantity, discount in lines
    ]
    assert [total for _, total in collect_sorted_rows(totals_df)] == expected


def test_half_cent_rounding_matches_decimal_arithmetic_at_any_magnitude(spark):
    rng = random.Random(3)
    lines = [
        (20199271823.565, 1, 0.0),
        (69.724922775, 1_000_000, 0.0),
        (1e-7, 2**62, 99.5),
        (1e17, 3, 150.0),
    ]
    for _ in range(600):
        unscaled = 10 * rng.randrange(10 ** rng.randint(1, 14)) + 5
        scale = rng.randint(0, 12)
        discount = rng.choice([0.0, 0.0, 200.0, 99.9999999, rng.uniform(1, 99)])
        lines.append(
            (
                float(f"{unscaled}e-{scale + 3}"),
                rng.choice([1, -1]) * 10**scale,
                discount,
            )
        )
    rows = [(i, *line) for i, line in enumerate(lines)]
    totals_df = create_df(
        spark, "place bigint, price double, units bigint, off double", rows
    ).selectExpr("place", discounted_total("price", "units", "off"))
    with localcontext(Context(prec=80)):
        exact_totals = [
            Decimal(str(price)) * quantity * (1 - Decimal(str(discount_pct)) / 100)
            for price, quantity, discount_pct in lines
        ]
        assert [total for _, total in collect_sorted_rows(totals_df)] == list(
            map(to_cents, exact_totals)
        )


def test_sums_and_means_with_fractional_cents_are_exact(spark):
    rng = random.Random(2)
    groups = [
        [Decimal(rng.randint(-50000, 50000)) / 1000 for _ in range(rng.randint(1, 6))]
        for _ in range(600)
    ]
    groups += [
        list(map(Decimal, texts))
        for texts in (["1e15", "0.07", "-1e15"], ["9e19", "9e19", "-0.005", "-9e19"])
    ]
    groups.append([Decimal("9000000000000.01")] * 2000 + [Decimal("-9e12")] * 2000)
    rows = [
        (key, float(amount)) for key, amounts in enumerate(groups) for amount in amounts
    ]
    total = Money.of("amount").sum()
    agg_df = (
        create_df(spark, "key bigint, amount double", rows)
        .groupBy("key")
        .agg(total.rounded(), total.per(count("*")))
    )
    assert collect_sorted_rows(agg_df) == [
        (key, to_cents(sum(group)), to_cents(sum(group) / len(group)))
        for key, group in enumerate(groups)
    ]


def test_large_amount_does_not_overflow(spark):
    amounts_df = create_df(spark, "amount double", [(1e300,), (0.005,), (None,)])
    assert amounts_df.select(Money.of("amount").sum().rounded()).first()[0] == 1e300
    assert evaluate(spark, discounted_total("value", "2", "50"), [1e300], "double") == [
        pytest.approx(1e300)
    ]
