"""Compare the generic operators with brute-force results on random data with hot keys, duplicates and outliers."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, combinations, permutations
from math import ceil

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import day, create_df, collect_sorted_rows
from tillhouse.operators.distinct import count_ids_and_sum
from tillhouse.operators.edit_distance import find_similar_pairs
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.history import build_scd2_versions
from tillhouse.operators.joins import as_of_join, repeated_lookup
from tillhouse.operators.ranking import exact_quantiles, with_running_totals
from tillhouse.operators.set_similarity import find_similar_sets
from tillhouse.session import settings

NEW_YEAR = day("2026-01-01")


@pytest.fixture(scope="module")
def sets():
    """Return small random sets, a heavily duplicated set, two sets with nearly all items, and sets of extreme IDs."""
    rng = random.Random(1)
    small_sets = [set(rng.sample(range(-5, 20), rng.randint(1, 7))) for _ in range(120)]
    return [
        *small_sets,
        *40 * [{1, 2, 3, 4}],
        set(range(-5, 30)),
        set(range(25)),
        {-(2**63), 2**63 - 1},
        {999},
    ]


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small test inputs are not merged into one partition."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def subset_counts(sets, size):
    return Counter(
        subset for items in sets for subset in combinations(sorted(items), size)
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_distinct_ids_and_sums(spark):
    rng = random.Random(2)
    ids = [None, -(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1, *range(100, 300)]
    rows = [
        (rng.choice(["a", "a", "b", None]), rng.choice(ids), rng.choice(ids[:9]), 1)
        for _ in range(900)
    ]
    df = create_df(
        spark,
        "key string, x bigint, y bigint, n bigint",
        [*rows, ("void", None, None, None)],
    )
    expected = {"void": (0, 0, None)}
    for key in ("a", "b", None):
        _, xs, ys, ones = zip(*(row for row in rows if row[0] == key), strict=True)
        expected[key] = (len({*xs} - {None}), len({*ys} - {None}), sum(ones))
    counts_df = count_ids_and_sum(
        df, ["key"], {"xs": "x", "ys": "y"}, {"total": col("n")}
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(counts_df)} == expected


def test_running_totals_accumulate_across_partitions(spark, many_slices):
    amounts = [random.Random(position).randint(-5, 20) for position in range(300)]
    totals_df = with_running_totals(
        create_df(spark, "place bigint, n bigint", enumerate(amounts)), ["place"], ["n"]
    )
    expected = [
        (position, running_total, sum(amounts))
        for position, running_total in enumerate(accumulate(amounts))
    ]
    assert collect_sorted_rows(totals_df, "place", "running_n", "overall_n") == expected
    assert totals_df.select("slice").distinct().count() > 1


def test_exact_quantiles(spark, many_slices):
    rng = random.Random(3)
    groups = {
        "big": [rng.randint(-50, 400) for _ in range(500)],
        "tied": 30 * [7] + [8],
        "one": [1],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"half": Fraction(1, 2), "most": Fraction(95, 100), "top": Fraction(1)}
    assert collect_sorted_rows(
        exact_quantiles(
            create_df(spark, "name string, n bigint", rows), "n", ["name"], quantiles
        )
    ) == [
        (
            name,
            *(
                sorted(values)[ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ),
        )
        for name, values in sorted(groups.items())
    ]


def test_as_of_join_ignores_future_rows_and_preserves_nulls(spark):
    days = [NEW_YEAR + timedelta(days=offset) for offset in range(4)]
    price_history = create_df(
        spark,
        "key bigint, since date, price double",
        [(1, days[1], 5.0), (1, days[3], None)],
    )
    facts = create_df(
        spark,
        "key bigint, day date",
        [*((1, as_of_date) for as_of_date in days), (1, None), (None, days[3])],
    )
    assert collect_sorted_rows(
        as_of_join(facts, price_history, "key", "day", "since")
    ) == [
        (None, days[3], None, None),
        (1, None, None, None),
        (1, days[0], None, None),
        (1, days[1], days[1], 5.0),
        (1, days[2], days[1], 5.0),
        (1, days[3], days[3], None),
    ]


def test_repeated_lookup_spreads_hot_key_across_partitions_without_dropping_rows(spark):
    facts = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with repeated_lookup(facts, ["key"]) as join_lookup:
        joined_df = join_lookup(
            spark.range(9000).selectExpr("id AS key", "-id AS value")
        )
        rows = collect_sorted_rows(
            joined_df.select("id", "value", spark_partition_id())
        )
    assert [row[:2] for row in rows] == [
        (row_id, -row_id if row_id % 3 else 0) for row_id in range(9000)
    ]
    assert max(Counter(row[2] for row in rows).values()) < 9000 / 4


def test_scd2_creates_new_version_when_value_reverts(spark):
    days = [NEW_YEAR + timedelta(days=offset) for offset in range(5)]
    snapshots = zip(5 * [1], days, [None, None, "a", "a", None], strict=True)
    assert collect_sorted_rows(
        build_scd2_versions(
            create_df(spark, "key bigint, valid_from date, city string", snapshots),
            "key",
            ["city"],
        )
    ) == [
        (1, 1, None, days[0], days[2], False),
        (1, 2, "a", days[2], days[4], False),
        (1, 3, None, days[4], None, True),
    ]


@pytest.mark.parametrize("broadcast_edges", [0, 1000])
def test_connected_components_handles_long_chains_and_hubs(
    spark, monkeypatch, broadcast_edges
):
    monkeypatch.setattr("tillhouse.operators.graphs._BROADCAST_EDGES", broadcast_edges)
    chain = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, spoke) for spoke in range(500, 600)),
        (2001, 2000),
    ]
    edges_df = create_df(
        spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
    )
    expected_roots = (
        dict.fromkeys(range(1, 200), 0)
        | dict.fromkeys([*range(501, 600), 1000], 500)
        | {2001: 2000}
    )
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        expected_roots.items()
    )


def test_finds_all_pairs_within_edit_distance_in_small_and_large_blocks(spark):
    rng = random.Random(5)

    def add_typos(text):
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "a", "é", "𝒳"])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    base_strings = [
        "".join(rng.choices("abé ", k=length))
        for length in (1, 3, 8, 8, 38, 40, 41, 43, 90)
    ]
    rows = [
        (key, int(key < 20), add_typos(rng.choice(base_strings))) for key in range(150)
    ]
    distances = (
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    )
    matches_df = find_similar_pairs(
        create_df(spark, "id bigint, town bigint, name string", rows),
        "id",
        "name",
        ["town"],
        2,
    )
    assert collect_sorted_rows(matches_df) == [
        pair for pair in distances if pair[2] <= 2
    ]


@pytest.mark.parametrize("min_size", [1, 5])
def test_sets_of_frequent_items_match_across_set_sizes(spark, monkeypatch, min_size):
    monkeypatch.setattr("tillhouse.operators.set_similarity._POPULAR_HOLDERS", 12)
    rng, sets = random.Random(7), []
    for size in [*range(2, 80), *range(5, 30)]:
        sampled_items = rng.sample(range(350), size)
        sets += [set(sampled_items), set(sampled_items[: ceil(Fraction(2, 5) * size)])]
    similar_pairs = {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in permutations(enumerate(sets), 2)
        if min(len(left), len(right)) >= min_size
        and 5 * len(left & right) >= 2 * len(left | right)
    }
    set_items_df = create_df(
        spark,
        "owner bigint, item bigint",
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
    )
    matches = set(
        collect_sorted_rows(
            find_similar_sets(set_items_df, Fraction(2, 5), min_size, partners=3),
            "owner",
            "partner",
        )
    )
    assert (
        matches <= similar_pairs and dict(matches).keys() == dict(similar_pairs).keys()
    )


def test_match_with_same_frequent_items_does_not_exclude_closer_matches(spark):
    sets = [set(range(10)), set(range(4)), *4 * [set(range(1, 10))], *10 * [{0}]]
    set_items_df = create_df(
        spark,
        "owner bigint, item bigint",
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
    )
    matches_df = find_similar_sets(
        set_items_df, Fraction(2, 5), min_size=4, partners=5
    ).filter("owner = 0")
    assert collect_sorted_rows(matches_df) == [
        (0, 1, 4, 0.4),
        *((0, match_id, 9, 0.9) for match_id in range(2, 6)),
    ]


def test_jaccard_similarity_is_exact_for_sets_above_and_below_array_size_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.set_similarity._LISTED_SET", 24)
    sizes = [5, 9, 10, 24, 25, 60, 61]
    set_items_df = create_df(
        spark,
        "owner bigint, item bigint",
        [(size, item) for size in sizes for item in range(size)],
    )
    all_pairs = [
        (*pair, min(pair), min(pair) / max(pair)) for pair in permutations(sizes, 2)
    ]
    matches_df = find_similar_sets(set_items_df, Fraction(2, 5), min_size=5, partners=6)
    assert collect_sorted_rows(matches_df) == [
        row for row in all_pairs if row[3] >= 0.4
    ]


@pytest.mark.parametrize("giants", [[], [900], [900, 400]])
def test_every_matchable_set_gets_matches_with_exact_jaccard_similarity(
    spark, monkeypatch, giants
):
    monkeypatch.setattr("tillhouse.operators.set_similarity._SLICE_HOLDERS", 16)
    rng = random.Random(6)
    zipf_weights = [1 / rank for rank in range(1, 61)]
    sets = [
        set(rng.choices(range(60), zipf_weights, k=rng.randint(3, 25)))
        for _ in range(250)
    ]
    sets += [*30 * [set(range(100, 106))], *(set(range(size)) for size in giants)]
    similar_pairs = {
        (left_id, right_id): (len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in permutations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 5
        and 5 * len(left & right) >= 2 * len(left | right)
    }
    set_items_df = create_df(
        spark,
        "owner bigint, item bigint",
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
    )
    matches = collect_sorted_rows(
        find_similar_sets(set_items_df, Fraction(2, 5), min_size=5, partners=3)
    )
    assert all(similar_pairs[row[:2]] == row[2:] for row in matches) and len(
        set(matches)
    ) == len(matches)
    assert {row[0] for row in matches} == {left_id for left_id, _ in similar_pairs}
    assert max(Counter(row[0] for row in matches).values()) == 3
