"""Tests for Kneser-Ney models against a reference implementation, and language identification on held-out texts."""

from __future__ import annotations

import string
from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)
from tillhouse.llm import kneser_ney
from tillhouse.llm.languages import (
    TrainingConfig,
    identify_language,
    filter_known_languages,
    train_language_models,
)
from tillhouse.llm.queries import document_languages

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka to mi ra ne su lo",
    "sch": "sch ein ung ber keit ö",
    "ру": "ра ко ни ст во ль",
}


def fit_model(text, order):
    return kneser_ney.CharacterModel.estimate(
        *next(kneser_ney.count_ngrams(pa.array([text]), order))
    )


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / kneser_ney.CODE_POINTS
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [n for seen, n in counts.items() if seen[:-1] == ngram[:-1]]
    count_of_counts = Counter(counts.values())
    if not successor_counts:
        return lower_order_prob
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (seed, generate_text(seed, 20 + seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(80)
    ]
    edge_case_rows = [
        (1, None, "xx"),
        (2, "unlabelled", None),
        (3, "", "ka"),
        *rows[:1] * 50,
    ]
    return train_language_models(
        with_conflicting_columns(documents(spark, rows + edge_case_rows)),
        TrainingConfig(sample_texts=60),
    )


def test_cross_entropy_matches_reference_implementation():
    def extract_trigrams(text):
        return [f"^^{text}$"[start : start + 3] for start in range(len(text) + 1)]

    training_text = generate_text(1, 60).replace("\n", " ")
    expected = np.mean(
        [
            -log2(
                reference_probability(Counter(extract_trigrams(training_text)), ngram)
            )
            for ngram in extract_trigrams("kato zé mi")
        ]
    )
    entropies, lengths = kneser_ney.compute_cross_entropies(
        [fit_model(training_text, 3)], pa.array(["Kato, 12 ZÉ\nmi"]), 3
    )
    assert (entropies[0, 0], lengths[0]) == (pytest.approx(expected), 10)


@pytest.mark.parametrize("context", ["ka", "za", "zz"])
def test_probabilities_sum_to_one(context):
    code_points = np.arange(kneser_ney.CODE_POINTS, dtype=np.uint32)
    ngrams = np.column_stack(
        [*(np.full_like(code_points, ord(letter)) for letter in context), code_points]
    )
    assert next(
        kneser_ney.compute_ngram_probabilities(
            [fit_model(generate_text(1, 200), 3)], ngrams
        )
    ).sum() == pytest.approx(1)


def test_classifies_known_unknown_and_non_alphabetic_texts(spark, models):
    known_cases = [
        (generate_text(500, 30, syllables), lang, False)
        for lang, syllables in SYLLABLES.items()
    ]
    dominant_suffix_case = (
        generate_text(1, 200_000, SYLLABLES["ka"])
        + generate_text(2, 900_000, SYLLABLES["sch"]),
        "sch",
        None,
    )
    unknown_cases = [
        (generate_text(1, 100, " ".join(letters)), None, True)
        for letters in (string.ascii_lowercase, "αβγδεζ")
    ]
    non_alphabetic_cases = [(text, "und", True) for text in (None, "", " 123 !? 😀 ́")]
    cases = [
        *known_cases,
        (known_cases[0][0].upper().replace(" ", " ## "), "ka", False),
        dominant_suffix_case,
        *unknown_cases,
        *non_alphabetic_cases,
    ]
    docs_df = documents(spark, enumerate(text for text, _, _ in cases))
    results = sorted(
        docs_df.select("doc_id", identify_language(spark, models)).collect()
    )
    for (_, lang, rejected), (_, prediction) in zip(cases, results, strict=True):
        assert prediction.lang == lang if lang else prediction.lang in SYLLABLES
        assert rejected in (prediction.rejected, None) and 0 <= prediction.score <= 1


def test_calibration_rejects_unseen_related_language(spark):
    rows = [
        (seed, generate_text(seed, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(2000)
    ]
    trained_models = train_language_models(documents(spark, rows))
    known_df, related_df = (
        filter_known_languages(
            documents(
                spark,
                [(i, generate_text(5000 + i, 40, syllables)) for i in range(1000)],
            ),
            trained_models,
        )
        for syllables in (SYLLABLES["ka"], "ka to mi ra ne su la")
    )
    assert known_df.count() >= 995
    assert related_df.count() <= 5


def test_filter_preserves_accepted_rows(spark, models):
    text = generate_text(900, 50, SYLLABLES["sch"])
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, text), (1, text), (None, text), (2, None), (3, "qxzj " * 99)]
        )
    )
    assert_same_rows(
        filter_known_languages(docs_df, models).collect(),
        docs_df.filter(docs_df.text == text).collect(),
    )


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], ("und", 0.0)),
        ([(1, "abc", None)], ("und", 0.0)),
        ([(1, "abc", "b"), (2, "abc", "a")], ("a", 0.5)),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, training, expected):
    trained_models = train_language_models(documents(spark, training))
    prediction = (
        documents(spark, [(1, "abc")])
        .select(identify_language(spark, trained_models))
        .first()[0]
    )
    assert (prediction.lang, prediction.score, prediction.rejected) == (
        *expected,
        False,
    )


def test_duplicate_rows_do_not_affect_training(spark):
    rows = [
        (seed, generate_text(seed, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    baseline, with_duplicates = (
        train_language_models(
            documents(spark, rows + num_copies * rows[:1]),
            TrainingConfig(sample_texts=30),
        )
        for num_copies in (0, 20_000)
    )
    assert with_duplicates.languages == baseline.languages == sorted(SYLLABLES)
    assert with_duplicates.usual_bits == pytest.approx(baseline.usual_bits)


def test_held_out_accuracy(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        document_languages(spark, f"{data_root}/sf0.01")
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.005
