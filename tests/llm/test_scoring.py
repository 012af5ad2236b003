"""Test unigram and PPM language model scores against reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import pytest

from tests.llm.corpus import (
    documents,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tillhouse.llm.ppm import train_ppm
from tillhouse.llm.queries import language_model_scores
from tillhouse.llm.scoring import score_documents, train_unigram


class ReferencePpm:
    """Reference PPM model using escape method C and an explicit set of excluded symbols."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for context, symbol in (event for text in texts for event in self.events(text)):
            for start in range(order + 1):
                self.trie[context[start:]][symbol] += 1

    def events(self, text):
        symbols = ["begin"] * self.order + [*ascii_lower(text).encode(), "end"]
        return [
            (tuple(symbols[i - self.order : i]), symbols[i])
            for i in range(self.order, len(symbols))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (self.trie.get(context[start:]) for start in range(self.order + 1))
        ):
            total = sum(
                count
                for candidate, count in counts.items()
                if candidate not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (257 - len(excluded))

    def score(self, text):
        return sum(log10(self.probability(*event)) for event in self.events(text))


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def assert_close(actual, expected):
    """Assert that rows match in any order, comparing floats with a tolerance.

    Log probabilities are quantized to multiples of 2^-36, which shifts the score of a few thousand events by up to 1e-7.
    """

    def sort_key(row):
        return repr(
            [round(value, 3) if isinstance(value, float) else value for value in row]
        )

    def to_approx(row):
        return tuple(
            pytest.approx(value, abs=1e-7) if isinstance(value, float) else value
            for value in row
        )

    assert sorted(map(tuple, actual), key=sort_key) == list(
        map(to_approx, sorted(expected, key=sort_key))
    )


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "abba"], 2)
    for context in [("begin", "begin"), tuple(b"ab"), tuple(b"zb"), tuple(b"zz")]:
        assert sum(
            model.probability(context, symbol) for symbol in [*range(256), "end"]
        ) == pytest.approx(1)


def test_scores_match_brute_force_on_edge_case_rows(spark, tmp_path):
    rows = with_edge_case_rows(generate_text(seed, 40).title() for seed in range(30))
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    ppm = ReferencePpm(train_texts, 5)

    def build_expected_row(doc_id, text):
        frequencies = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        return (
            doc_id,
            doc_id in held_out,
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
            unigram_score,
            ppm.score(text),
        )

    actual = language_model_scores(spark, str(tmp_path)).drop("bits_per_byte").collect()
    assert_close(actual, [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize(("order", "broadcast_keys"), [(0, 0), (2, 20), (6, 0)])
def test_scores_are_independent_of_broadcast_size(spark, order, broadcast_keys):
    train_texts = [generate_text(seed, 60) for seed in range(5)]
    rows = with_edge_case_rows([generate_text(9, 80), generate_text(1, 60)])
    model = train_ppm(documents(spark, enumerate(train_texts)), order)
    scores_df = score_documents(
        documents(spark, rows), {"ppm": model}, broadcast_keys
    ).select("doc_id", "ppm.log10")
    reference = ReferencePpm(train_texts, order)
    assert_close(
        scores_df.collect(), [(doc_id, reference.score(text)) for doc_id, text in rows]
    )


def test_text_spanning_multiple_windows_is_fully_scored(spark):
    corpus_df = documents(spark, [(1, "ab " * 1_500_000), (2, "ab")], partitions=1)
    unigram, token_count = train_unigram(corpus_df)
    models = {
        "words": unigram,
        "bytes": train_ppm(documents(spark, [(1, "ab ab ab")]), 2),
    }
    long_doc = score_documents(corpus_df, models).filter("doc_id = 1").first()
    score_2x, score_3x = (
        ReferencePpm(["ab ab ab"], 2).score("ab " * repeats) for repeats in (2, 3)
    )
    assert (token_count, long_doc.words.events, long_doc.bytes.events) == (
        1_500_003,
        1_500_001,
        4_500_001,
    )
    assert long_doc.bytes.log10 == pytest.approx(
        score_2x + (score_3x - score_2x) * 1_499_998
    )


def test_untrained_models_are_uniform(spark):
    empty_df = documents(spark, [])
    models = {"words": train_unigram(empty_df)[0], "bytes": train_ppm(empty_df)}
    row = score_documents(documents(spark, [(1, "abc")]), models).first()
    assert tuple(row.words) == (2, 0, 0.0)
    assert tuple(row.bytes) == pytest.approx((4, 0, -4 * log10(257)))
