"""Test embedding duplicate groups against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import assert_same_rows, with_conflicting_columns
from tests.llm.test_near_duplicates import connected_components
from tillhouse.llm import vector_codes
from tillhouse.llm.cliques import NO_CLIQUE, Cliques
from tillhouse.llm.multi_index import MultiIndex
from tillhouse.llm.vector_duplicates import (
    VectorSearchConfig,
    tune_index,
    find_vector_duplicate_groups,
)
from tillhouse.llm.workers import prepare


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_neighbours(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def exact_adjacency_matrix(vectors):
    return (normalize(vectors) @ normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_traversal_visits_all_cells_by_distance():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((200, 7))
    index = MultiIndex.fit(vectors, 6, rng)
    centroids = np.array(
        [[*front, *back] for front in index.front for back in index.back]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (index.nearest_cells(vectors, 99) == distances.argsort(axis=1)).all()


def test_pairs_near_threshold_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    base = normalize(rng.standard_normal((3000, 64)))
    vectors = np.vstack(
        [
            base,
            make_neighbours(base[:1500], 0.901, rng),
            make_neighbours(base[1500:], 0.899, rng),
        ]
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    config = VectorSearchConfig(cell_rows=32)
    actual = np.array(
        [
            row.n_links
            for row in sorted(find_vector_duplicate_groups(df, config).collect())
        ]
    )
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.95 * expected.sum()
    tuned = tune_index(df.withColumnRenamed("vec_id", "id"), len(vectors), config)
    assert tuned.measured_recall >= config.recall
    assert tuned.probes < tuned.index.cells / 4


def test_rare_duplicates_are_found_when_initial_probe_count_is_too_low(
    spark, monkeypatch
):
    monkeypatch.setattr(MultiIndex, "probes_for", lambda *_: 1)
    rng = np.random.default_rng(7)
    base = normalize(rng.standard_normal((3000, 64)))
    vectors = np.vstack([base, make_neighbours(base[:10], 0.901, rng)])
    config = VectorSearchConfig(cell_rows=32, recall_queries=16)
    actual = sorted(
        find_vector_duplicate_groups(
            embeddings(spark, enumerate(vectors.tolist())), config
        ).collect()
    )
    assert sum(row.n_links for row in actual) == 20
    assert [row.n_links for row in actual] == exact_adjacency_matrix(vectors).sum(
        axis=1
    ).tolist()


@pytest.mark.parametrize("crowd", [0, 100])
def test_measured_recall_is_none_without_edges_outside_cliques(spark, crowd):
    rng = np.random.default_rng(8)
    base = normalize(rng.standard_normal((300, 64)))
    vectors = np.vstack(
        [base, make_neighbours(np.tile(base[:1], (crowd, 1)), 0.999, rng)]
    )
    df = embeddings(prepare(spark), enumerate(vectors.tolist())).withColumnRenamed(
        "vec_id", "id"
    )
    assert (
        tune_index(df, len(vectors), VectorSearchConfig(tile_hosts=64)).measured_recall
        is None
    )


def test_skewed_cells_with_small_tiles_count_each_edge_once(spark):
    rng = np.random.default_rng(2)
    cluster = 1 + 0.3 * rng.standard_normal((150, 8))
    vectors = np.vstack(
        [
            rng.standard_normal((200, 8)),
            cluster,
            cluster[:5],
            cluster[:5],
            3 * cluster[:5],
        ]
    )
    config = VectorSearchConfig(recall=1.0, cell_rows=16, tile_hosts=8, tile_guests=32)
    groups_df = find_vector_duplicate_groups(
        embeddings(spark, enumerate(vectors.tolist())), config
    )
    adjacency = exact_adjacency_matrix(vectors)
    group_ids = map(min, connected_components(len(vectors), np.argwhere(adjacency)))
    assert_same_rows(
        groups_df.collect(),
        [
            (i, int(adjacency[i].sum()), group_id, i == group_id)
            for i, group_id in enumerate(group_ids)
        ],
    )


def test_all_pairs_in_a_clique_meet_similarity_threshold():
    rng = np.random.default_rng(4)
    centre = np.tile(normalize(rng.standard_normal((1, 3))), (900, 1))
    vectors = make_neighbours(centre, rng.uniform(0.95, 1, (900, 1)), rng)
    labels = Cliques.fit(vectors, 0.9, 20).assign(vectors)
    assert np.count_nonzero(labels != NO_CLIQUE) > 300
    assert all(
        (vectors[labels == label] @ vectors[labels == label].T >= 0.9).all()
        for label in set(labels) - {NO_CLIQUE}
    )


@pytest.mark.parametrize("others", [0, 300])
def test_cliques_with_border_points_and_exact_duplicates_match_brute_force(
    spark, others
):
    rng = np.random.default_rng(5)
    first_centre = np.tile(normalize(rng.standard_normal((1, 16))), (400, 1))
    second_centre = np.tile(make_neighbours(first_centre[:1], 0.91, rng), (200, 1))
    clusters = make_neighbours(np.vstack([first_centre, second_centre]), 0.99, rng)
    border_points = make_neighbours(first_centre[: others // 10], 0.92, rng)
    vectors = np.vstack(
        [clusters, clusters[:7], border_points, rng.standard_normal((others, 16))]
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    config = VectorSearchConfig(
        recall=1.0, recall_queries=1000, cell_rows=16, tile_hosts=64, tile_guests=128
    )
    adjacency = exact_adjacency_matrix(vectors)
    group_ids = map(min, connected_components(len(vectors), np.argwhere(adjacency)))
    expected = [
        (i, int(adjacency[i].sum()), group_id, i == group_id)
        for i, group_id in enumerate(group_ids)
    ]
    assert_same_rows(find_vector_duplicate_groups(df, config).collect(), expected)
    tuned = tune_index(df.withColumnRenamed("vec_id", "id"), len(vectors), config)
    assert (tuned.cliques.assign(clusters) != NO_CLIQUE).mean() > 0.9


@pytest.mark.parametrize("length", [2, 64, 1024])
@pytest.mark.parametrize("outlier", [1, 300])
def test_vector_codes_prune_distant_pairs_without_false_negatives(length, outlier):
    rng = np.random.default_rng(6)
    vectors = normalize(
        rng.standard_normal((500, length)) * [outlier, *[1] * (length - 1)]
    )
    codes, near_codes, far_codes = (
        vector_codes.encode(make_neighbours(vectors, cosine, rng))
        for cosine in (1, 0.9, 0.7)
    )
    assert vector_codes.may_reach_cosine(codes, near_codes, 0.9).diagonal().all()
    assert not vector_codes.may_reach_cosine(codes, far_codes, 0.9).diagonal().any()
    assert vector_codes.may_reach_cosine(codes[:0], near_codes, 0.9).shape == (0, 500)


def test_handles_edge_case_vectors(spark):
    unmatchable = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2 + [[1.0, 1.0, 1.0]]
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (22, [-1.0, -1.0]),
    ]
    groups_df = find_vector_duplicate_groups(
        with_conflicting_columns(
            embeddings(spark, [*enumerate(unmatchable), *valid_rows])
        )
    )
    expected_valid = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 0, 22, True),
    ]
    assert_same_rows(
        groups_df.collect(),
        [*((i, 0, i, True) for i in range(len(unmatchable))), *expected_valid],
    )


def test_vectors_are_matched_within_each_dimensionality(spark):
    rng = np.random.default_rng(3)
    rows = []
    expected = []
    for dim, count in {4: 60, 3: 40, 2: 8}.items():
        vectors, offset = rng.standard_normal((count, dim)), len(rows)
        adjacency = exact_adjacency_matrix(vectors)
        group_ids = map(min, connected_components(count, np.argwhere(adjacency)))
        rows += enumerate(vectors.tolist(), offset)
        expected += [
            (offset + i, int(adjacency[i].sum()), offset + group_id, i == group_id)
            for i, group_id in enumerate(group_ids)
        ]
    groups_df = find_vector_duplicate_groups(
        embeddings(spark, rows), VectorSearchConfig(recall=1.0, tile_hosts=16)
    )
    assert_same_rows(groups_df.collect(), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_and_single_row_tables(spark, rows):
    assert_same_rows(
        find_vector_duplicate_groups(embeddings(prepare(spark), rows)).collect(),
        [(1, 0, 1, True)] * len(rows),
    )
