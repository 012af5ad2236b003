"""Tests that packing preserves every document's token ids and uses a near-minimal number of sequences."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.llm.test_tokens import whole_text_encoder
from tillhouse.llm.grouping_search import Island, lower_bound
from tillhouse.llm.packing import (
    PackingConfig,
    split_into_pieces,
    assemble_sequences,
    pack_pieces,
)
from tillhouse.llm.queries import VOCABULARY_FILE, packed_sequences
from tillhouse.llm.vocabularies import Vocabulary


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*whole_text_encoder(VOCABULARY_FILE)(text or ""), 1]
        for piece_idx, start in enumerate(range(0, len(token_ids), capacity)):
            piece_token_ids = token_ids[start : start + capacity]
            yield doc_id, piece_idx, start, len(piece_token_ids), np.array(
                piece_token_ids, "<u4"
            ).tobytes()


def count_gapless_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        *expected_offsets, total_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and total_length <= capacity
    return len(sequences)


def make_triplet_items(num_bins):
    """Generate triplets of item sizes that exactly fill bins of 1000, an optimum that best-fit decreasing misses."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(251, 260, num_bins)
    return np.concatenate([first, second, 1000 - first - second])


def test_sequences_preserve_document_token_ids(spark):
    rows = with_edge_case_rows(
        [
            *(generate_text(seed, 3 * seed) for seed in range(40)),
            "a " * 63,
            "a " * 64,
            generate_text(1, 5000),
        ]
    )
    pieces_df = split_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        Vocabulary.read(VOCABULARY_FILE),
        64,
        1,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), 64, PackingConfig(shard_pieces=100)
    ).cache()
    expected = list(expected_pieces(rows, 64))
    assert_same_rows(packed_df.select(pieces_df.columns).collect(), expected)
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_gapless_sequences(packed_df.collect(), 64)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * stop])
        for row in sequences
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    assert_same_rows(unpacked, [(piece[0], piece[-1]) for piece in expected])


def test_report_is_within_one_sequence_of_lower_bound(spark, data_root):
    rows = (
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = packed_sequences(spark, f"{data_root}/sf0.01").collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], crc32(piece[4])) for piece in expected_pieces(rows, 4096)],
    )
    assert (
        count_gapless_sequences(packed_rows, 4096)
        <= lower_bound(np.array([row.length for row in packed_rows]), 4096) + 1
    )


def test_island_search_beats_best_fit_decreasing_and_is_deterministic(spark):
    pieces_df = spark.createDataFrame(
        [(size,) for size in make_triplet_items(60).tolist()], "length long"
    )
    greedy_rows = pack_pieces(pieces_df, 1000, PackingConfig(generations=0)).collect()
    evolved_rows = pack_pieces(
        pieces_df, 1000, PackingConfig(generations=100)
    ).collect()
    assert (
        count_gapless_sequences(evolved_rows, 1000)
        <= count_gapless_sequences(greedy_rows, 1000) - 3
    )
    assert_same_rows(
        evolved_rows,
        pack_pieces(pieces_df, 1000, PackingConfig(generations=100)).collect(),
    )


def test_merges_partially_filled_sequences_across_shards(spark):
    pieces_df = spark.range(3000).selectExpr("id", "1 + id % 7 AS length")
    packed_rows = pack_pieces(pieces_df, 1000, PackingConfig(shard_pieces=40)).collect()
    assert_same_rows([row[:2] for row in packed_rows], pieces_df.collect())
    assert (
        count_gapless_sequences(packed_rows, 1000)
        <= lower_bound(np.array([row.length for row in packed_rows]), 1000) + 2
    )


@pytest.mark.parametrize("seed", range(20))
def test_genetic_operators_produce_valid_packings(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(rng.integers(1, 60), 101, rng.integers(1, 200))
    island = Island(sizes, 100, rng)
    population = island.evolve([], 4, 20)
    for packing in (
        *population,
        island.mutate(island.cross(population[0], np.arange(len(sizes)))),
    ):
        bin_loads = np.bincount(packing, sizes)
        assert (
            0 < bin_loads.min()
            and bin_loads.max() <= 100
            and len(bin_loads) >= island.fewest_bins >= sizes.sum() / 100
        )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(spark.createDataFrame([(length,)], "length long"), 10)
