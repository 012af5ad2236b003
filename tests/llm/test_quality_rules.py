"""Test quality metrics against a brute-force reference, and the filter cascade against its rules and labeled data."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, repeat, sha2, when

from tests.llm.corpus import (
    documents,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tillhouse.llm import quality
from tillhouse.llm.queries import quality_verdicts

CLEAN = generate_text(1, 240)

# Synthetic low-quality texts, keyed by the rule that must reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": "buy it now " * 30,
    "symbols": CLEAN.replace(" ", "## "),
    "word_length": " ".join(word * 9 for word in CLEAN.split()),
    "shouting": CLEAN.upper(),
    "exclamations": CLEAN.replace(" ", "!! "),
    "few_letters": " ".join(map(str, range(100, 300))),
    "repeated_lines": CLEAN + "\nsign up for our newsletter today" * 60,
    "bullet_list": "- " + CLEAN.replace("\n", "\n- "),
    "teasers": CLEAN.replace("\n", "...\n"),
    "placeholder": f"{CLEAN} Lorem ipsum dolor",
    "broken_encoding": CLEAN.replace("k", "�"),
}


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * repeats > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_quality_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    random_texts = (
        "".join(rng.choices(["a ", "b ", "A\n", "c\t", "#", "\r\n"], k=length))
        for length in range(150)
    )
    rows = with_edge_case_rows(
        [
            *random_texts,
            *LOW_QUALITY_TEXTS.values(),
            CLEAN,
            "a a a",
            "a a a a",
            generate_text(2, 300_000),
        ]
    )
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = quality_verdicts(spark, str(tmp_path)).collect()
    assert_same_rows([row[:-1] for row in actual], [brute_force(*row) for row in rows])
    assert not any(row.kept and row.base_failed for row in actual)


def test_each_rule_rejects_low_quality_text_and_accepts_clean_text(spark):
    corpus_df = documents(
        spark,
        [
            (0, CLEAN),
            *(
                (i, LOW_QUALITY_TEXTS[rule.name])
                for i, rule in enumerate(quality.RULES, 1)
            ),
        ],
    )
    rejection_cols = (
        quality.assess_quality([quality.CascadeStep(rule, 0, 0)]).rejected_by
        for rule in quality.RULES
    )
    clean, *low_quality = (
        row[1]
        for row in sorted(corpus_df.select("doc_id", array(*rejection_cols)).collect())
    )
    assert not any(clean)
    assert [rejections[i] for i, rejections in enumerate(low_quality)] == [
        rule.name for rule in quality.RULES
    ]


def test_filter_returns_passing_rows_unchanged(spark):
    corpus_df = with_conflicting_columns(
        documents(spark, with_edge_case_rows([CLEAN, *LOW_QUALITY_TEXTS.values()]))
    )
    assert_same_rows(
        quality.filter_by_quality(corpus_df).collect(),
        corpus_df.filter("doc_id = 0").collect(),
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def slow_predicate(text):
        return F.length(sha2(repeat(text.whole, 20_000), 512)) > 0

    rules = [
        quality.FilterRule(
            "slow_twin",
            lambda text: when(slow_predicate(text), text.whole.startswith("junk")),
        ),
        quality.FilterRule(
            "slow_but_needed",
            lambda text: when(slow_predicate(text), text.whole == "spam"),
        ),
        quality.FilterRule("quick", lambda text: text.whole.startswith("junk")),
    ]
    cascade = quality.plan_cascade(
        documents(spark, enumerate(["junk", "junk", "spam", "fine"] * 400)), rules
    )
    assert [(step.rule.name, step.selectivity) for step in cascade] == [
        ("quick", 0.5),
        ("slow_but_needed", 0.5),
        ("slow_twin", 0.0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        quality.BASE_RULES[0],
        quality.FilterRule("fails", lambda text: text.whole.cast("int") > 0),
    ]
    verdict = quality.assess_quality(
        [quality.CascadeStep(rule, 0, 0) for rule in rules]
    )
    assert (
        documents(spark, [(1, "no number")]).select(verdict).first()[0].rejected_by
        == "too_short"
    )


def test_verdicts_match_labels(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    verdicts_df = (
        quality_verdicts(spark, f"{data_root}/sf0.1")
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    pass_rates = dict(
        verdicts_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.998 and pass_rates[0] < 0.02
