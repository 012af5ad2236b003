"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    ascii_lower,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tillhouse.llm import hyperminhash
from tillhouse.llm.linking import as_edges, link_within_groups
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.llm.queries import near_duplicate_documents
from tillhouse.llm.rare_shingles import label_by_rare_shingles
from tillhouse.llm.workers import prepare


def shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def connected_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def brute_force(rows, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]

    def is_similar(left, right):
        intersection_size = len(left & right)
        return intersection_size and 100 * intersection_size >= 80 * (
            len(left) + len(right) - intersection_size
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    for (doc_id, _), doc_shingles, component in zip(
        rows, shingle_sets, connected_components(len(rows), edges)
    ):
        canonical_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(doc_shingles), canonical_id, doc_id == canonical_id


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate near-threshold variants, sliding windows, texts with a shared prefix, exact duplicates and short texts."""
    chain_words = generate_text(2, 700).split()
    shared_prefix = generate_text(3, 80)
    return [
        *(
            apply_random_edits(generate_text(1, 150), seed, seed % 7)
            for seed in range(120)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 600, 9)),
        *(
            f"{shared_prefix} {generate_text(100 + seed, 5 + seed)}"
            for seed in range(40)
        ),
        *[generate_text(4, 30), generate_text(4, 30).upper().replace(" ", "\t ")] * 10,
        *[
            "a b",
            "A  b",
            "a b c",
            "a b c d e f g",
            "a b c d e f g h",
            "a b c d e f g i",
            "a b c d e f",
        ],
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4), SimilarityConfig(5, cell_members=6, cell_bytes=4000)],
)
def test_groups_match_brute_force_regardless_of_cell_size(spark, similarity):
    rows = with_edge_case_rows(make_near_duplicate_texts())
    rows.append((None, rows[0][1]))
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), similarity
    )
    assert_same_rows(groups_df.collect(), brute_force(rows, similarity.shingle_words))


def test_report_matches_brute_force(spark, data_root):
    rows = (
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        near_duplicate_documents(spark, f"{data_root}/sf0.01").collect(),
        brute_force(rows, 4),
    )


def test_deduplication_preserves_one_row_per_group(spark):
    text = generate_text(1, 200)
    long_text = generate_text(2, 400_000)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 1, 1)),
        (None, text),
        (5, "other"),
        (8, None),
        (9, ""),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*rows, (20, long_text), (21, apply_random_edits(long_text, 1, 50))]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [rows[0], *rows[4:], (20, long_text)],
    )


def test_skewed_group_produces_linear_edge_count(spark):
    members_df = (
        prepare(spark).range(20_000).selectExpr("1L AS group", "id", "1 / 64 AS share")
    )
    edges_df = link_within_groups(
        members_df, members_df.select("id"), lambda _: lambda left, right: left >= 0
    )
    assert 19_999 <= edges_df.count() < 20_100


def test_large_dissimilar_group_uses_fallback_instead_of_pairwise_comparison(spark):
    members_df = (
        prepare(spark)
        .range(2100)
        .selectExpr("id div 2000 AS group", "id", "1 / 64 AS share")
    )
    edges_df = link_within_groups(
        members_df,
        members_df.select("id"),
        lambda _: lambda left, right: left < 0,
        as_edges,
    )
    components = connected_components(2100, edges_df.collect())
    assert components[0] == set(range(2000)) and all(
        len(component) == 1 for component in components[2000:]
    )


def test_groups_match_brute_force_on_templated_pages(spark):
    template = generate_text(5, 84)
    pages = [
        f"{template} {generate_text(200 + seed, 8 + seed % 12)}" for seed in range(240)
    ]
    rows = list(enumerate([*pages, *(f"{page} again" for page in pages[::7])]))
    actual = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(cell_members=16)
    ).collect()
    assert_same_rows(actual, brute_force(rows, 5))
    assert 100 < sum(row.kept for row in actual) < 200


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_rare_shingles_connect_all_similar_sets(spark, threshold):
    rng = random.Random(0)
    pools = [
        range(100 * pair_idx, 100 * pair_idx + pair_idx // 20 + 1)
        for pair_idx in range(400)
        for _ in range(2)
    ]
    shingle_sets = [
        {pool[0], *(shingle for shingle in pool if rng.random() < 0.85)}
        for pool in pools
    ]
    shingles_df = spark.createDataFrame(
        [(i, list(doc_shingles)) for i, doc_shingles in enumerate(shingle_sets)],
        "id long, shingles array<long>",
    )
    components = connected_components(
        len(shingle_sets), label_by_rare_shingles(shingles_df, threshold).collect()
    )
    pairs = enumerate(zip(shingle_sets[::2], shingle_sets[1::2]))
    similar_left_ids = [
        2 * pair_idx
        for pair_idx, (left, right) in pairs
        if len(left & right) >= threshold * len(left | right)
    ]
    assert similar_left_ids and all(
        left_id + 1 in components[left_id] for left_id in similar_left_ids
    )


def test_rare_shingles_split_large_group_just_below_threshold(spark):
    pair_shingles_sql = "sequence(100 * (id div 2 + 1), 100 * (id div 2 + 1) + 10)"
    shingles_df = spark.range(3000).selectExpr(
        "id", f"concat(sequence(1L, 80L), {pair_shingles_sql}) AS shingles"
    )
    edges_df = as_edges(label_by_rare_shingles(shingles_df, Fraction(4, 5)))
    assert_same_rows(edges_df.collect(), [(i + 1, i) for i in range(0, 3000, 2)])


@pytest.mark.parametrize("words", [40, 5000])
@pytest.mark.parametrize("shared", [0.0, 0.5, 0.9])
def test_jaccard_estimate_is_unbiased_and_bands_collide_at_expected_rate(words, shared):
    shift = round(words * (1 - shared))
    texts = [
        " ".join(f"{pair_idx}w{i + offset}" for i in range(words))
        for pair_idx in range(60)
        for offset in (0, shift)
    ]
    registers = hyperminhash.sketch(*hyperminhash.shingle_sets(pa.array(texts), 1))
    jaccard = (words - shift) / (words + shift)
    band_keys = hyperminhash.band_keys(registers, 6)
    estimates = hyperminhash.estimate_jaccard(
        registers[::2], registers[1::2], np.ones(60)
    )
    assert estimates.mean() == pytest.approx(jaccard, abs=0.02)
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(
        jaccard**6, abs=0.04
    )
