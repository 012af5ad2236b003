"""Tests for source targets against iterative budget reallocation, and for sampled sizes against those targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assert_same_rows,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm.mixing import MixConfig, mix_documents, plan_mix

RECIPE = MixConfig((5, 2, 1))


def make_skewed_rows():
    rng = random.Random(0)
    counts = {"B": 3, "a": 600, "b": 40, "é": 12, "￿": 60, "😀": 30, None: 25}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, "word " * int(rng.paretovariate(1.5) * 20), None, source)
        for i, source in enumerate(sources)
    ]
    edge_case_rows = [
        (1000 + i, text, None, "a") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        *edge_case_rows,
        *rows[:9],
        *[rows[650]] * 7,
        (None, "no id", None, "b"),
        (2000, None, None, "wordless"),
    ]


def reference_allocation(sizes, weights, budget, max_epochs):
    capped = set()
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget_per_weight = (
            budget - sum(max_epochs * sizes[source] for source in capped)
        ) / (sum(map(weights.get, uncapped)) or 1)
        targets = {
            source: budget_per_weight * weights[source] for source in uncapped
        } | {source: max_epochs * sizes[source] for source in capped}
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.mark.parametrize(
    "recipe",
    [
        RECIPE,
        MixConfig({"a": 1, None: 0.5, "b": 2}, budget=0.5, max_epochs=2),
        MixConfig((1,), budget=9),
    ],
)
def test_each_source_is_within_one_document_of_target(spark, recipe):
    rows = make_skewed_rows()
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    has_named_weights = isinstance(recipe.weights, dict)
    weights = (
        dict.fromkeys(sizes, 0) | recipe.weights
        if has_named_weights
        else dict(zip(sorted_sources, cycle(recipe.weights)))
    )
    targets = reference_allocation(
        sizes, weights, recipe.budget * sizes.total(), recipe.max_epochs
    )
    plan = plan_mix(with_conflicting_columns(documents(spark, rows)), recipe).collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in plan],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size <= recipe.max_epochs * row.size
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_skewed_rows(), partitions=7)
    )
    plan = plan_mix(
        documents(spark, reversed(make_skewed_rows()), partitions=2), RECIPE
    ).collect()
    mixed_df = mix_documents(docs_df, RECIPE)
    assert mixed_df.dtypes == docs_df.dtypes
    assert_same_rows(
        mixed_df.select("doc_id").collect(),
        [[row.doc_id] for row in plan for _ in range(row.copies)],
    )
