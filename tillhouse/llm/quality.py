"""Heuristic quality filters, evaluated as a short-circuit cascade of built-in Spark functions.

A document is kept if no rule rejects it, so rule order affects only the cost of filtering. :func:`plan_cascade`
profiles every rule on a sample and orders the rules by rejections per nanosecond.
The cascade is a single ``CASE`` expression that stops at the first matching rule and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import bind_once

_WORD_PATTERN = r"\S+"
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class TextFeatures:
    """Columns for a text and its words. Index by a ``MEASURES`` name to compute it or reuse its ``known`` value."""

    whole: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, measure: str) -> Column:
        return (
            self.known[measure]
            if measure in self.known
            else MEASURES[measure](self).cast("long")
        )

    def count(self, pattern: str) -> Column:
        """Count the matches of a regular expression in the text."""
        return regexp_count(self.whole, lit(pattern)).cast("long")

    def over_lines(self, measure: Callable[[Column], Column]) -> Column:
        """Apply ``measure`` to the array of non-blank lines."""
        return bind_once(
            F.filter(split(self.whole, "\n"), lambda line: line.rlike(r"\S")), measure
        )


@dataclass(frozen=True)
class FilterRule:
    """A named predicate for rejecting documents. A null result does not reject."""

    name: str
    rejects: Callable[[TextFeatures], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its mean runtime and rejection rate, measured on the sampled documents that pass earlier rules."""

    rule: FilterRule
    nanoseconds: float
    selectivity: float


MEASURES: dict[str, Callable[[TextFeatures], Column]] = {
    "n_words": lambda text: size(text.words),
    "word_chars": lambda text: length(concat_ws("", text.words)),
    "n_symbols": lambda text: text.count("[#*$%&|<>]"),
    "n_dup_lines": lambda text: text.over_lines(
        lambda lines: size(lines) - size(array_distinct(lines))
    ),
    "n_repeat_words": lambda text: _count_words_in_repeated_ngrams(text.words),
}


def _matching_line_fraction(text: TextFeatures, pattern: str) -> Column:
    return text.over_lines(
        lambda lines: try_divide(
            size(F.filter(lines, lambda line: line.rlike(pattern))), size(lines)
        )
    )


def _duplicate_line_fraction(lines: Column) -> Column:
    deduped_chars, total_chars = (
        length(concat_ws("", array)) for array in (array_distinct(lines), lines)
    )
    return 1 - try_divide(deduped_chars, total_chars)


# Baseline rules for all training text: reject documents that are too short or mostly repetitive.
BASE_RULES = (
    FilterRule("too_short", lambda text: text["n_words"] < 50),
    FilterRule(
        "repetitive", lambda text: 100 * text["n_repeat_words"] > 50 * text["n_words"]
    ),
)

# Language-agnostic heuristics for menus, spam, tables and placeholders, based on Rae et al. 2021 and Raffel et al. 2020.
RULES = (
    *BASE_RULES,
    FilterRule("symbols", lambda text: text["n_symbols"] > 0.1 * text["n_words"]),
    FilterRule(
        "word_length",
        lambda text: ~try_divide(text["word_chars"], text["n_words"]).between(2, 15),
    ),
    FilterRule(
        "shouting", lambda text: text.count(r"\p{Lu}{2,}") > 0.4 * text["n_words"]
    ),
    FilterRule(
        "exclamations", lambda text: text.count("[!?]{2,}") > 0.2 * text["n_words"]
    ),
    FilterRule(
        "few_letters", lambda text: text.count(r"\p{L}\S*") < 0.7 * text["n_words"]
    ),
    FilterRule(
        "repeated_lines", lambda text: text.over_lines(_duplicate_line_fraction) > 0.4
    ),
    FilterRule(
        "bullet_list",
        lambda text: _matching_line_fraction(text, r"^\s*[-*•‣◦]\s") > 0.9,
    ),
    FilterRule(
        "teasers",
        lambda text: _matching_line_fraction(text, r"(?:\.\.\.|…)\s*+$") > 0.3,
    ),
    FilterRule("placeholder", lambda text: text.whole.rlike("(?i)lorem ipsum")),
    FilterRule(
        "broken_encoding", lambda text: text.count("�") > 0.05 * text["n_words"]
    ),
)


def plan_cascade(
    documents: DataFrame, rules: Sequence[FilterRule] = RULES, sample_rows: int = 2000
) -> list[CascadeStep]:
    """Order the rules by rejections per unit cost, profiled on at most ``sample_rows`` documents.

    Rules are chosen greedily on the documents that pass earlier rules, so only one of two redundant rules is
    promoted. Rules that reject nothing go last, cheapest first. An empty sample preserves the given order.
    """
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    profiles = (
        documents.select("text")
        .sample(fraction, seed=0)
        .select(_with_text_features(lambda text: _profile_rules(rules, text)))
    )
    samples = [row[0] for row in profiles.repartition(1).take(sample_rows)]

    def build_step(index: int) -> CascadeStep:
        elapsed_ns = sum(
            sample[index + 1].clock - sample[index].clock for sample in samples
        )
        n_rejected = sum(sample[index].rejected for sample in samples)
        return CascadeStep(
            rules[index],
            max(elapsed_ns, 1) / max(len(samples), 1),
            n_rejected / max(len(samples), 1),
        )

    cascade, pending = [], list(range(len(rules)))
    while pending:
        steps = {index: build_step(index) for index in pending}
        best = min(
            pending,
            key=lambda i: (
                -steps[i].selectivity / steps[i].nanoseconds,
                steps[i].nanoseconds,
            ),
        )
        cascade.append(steps[best])
        pending.remove(best)
        samples = [sample for sample in samples if not sample[best].rejected]
    return cascade


def assess_quality(
    cascade: Sequence[CascadeStep], measures: Sequence[str] = ()
) -> Column:
    """Return a struct of the requested ``MEASURES`` for the ``text`` column, plus ``rejected_by``.

    ``rejected_by`` names the first rule that rejects the document, or is null if it passes.
    Null text is treated as empty, so all its measures are 0.
    """

    def apply_rules(text: TextFeatures, precomputed: Mapping[str, Column]) -> Column:
        features = TextFeatures(text.whole, text.words, precomputed)
        rejected_by = reduce(
            lambda acc, step: acc.when(step.rule.rejects(features), step.rule.name),
            cascade,
            when(lit(False), ""),
        )
        return struct(
            *(value.alias(name) for name, value in precomputed.items()),
            rejected_by.alias("rejected_by"),
        )

    def assess_text(text: TextFeatures) -> Column:
        values = F.array(*(text[name] for name in measures))
        return bind_once(
            values,
            lambda bound: apply_rules(
                text, {name: bound[i] for i, name in enumerate(measures)}
            ),
        )

    return _with_text_features(assess_text)


def filter_by_quality(
    documents: DataFrame, rules: Sequence[FilterRule] = RULES
) -> DataFrame:
    """Return the rows that pass every rule, unmodified. Each row is evaluated independently on its own text."""
    return documents.filter(
        assess_quality(plan_cascade(documents, rules)).rejected_by.isNull()
    )


def _with_text_features(func: Callable[[TextFeatures], Column]) -> Column:
    def bind_words(text: Column) -> Column:
        return bind_once(
            regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            lambda words: func(TextFeatures(text, words)),
        )

    return bind_once(coalesce(col("text"), lit("")), bind_words)


def _profile_rules(rules: Sequence[FilterRule], text: TextFeatures) -> Column:
    """Return each rule's result with an executor timestamp taken just before it runs, plus a final timestamp."""
    results = [*(rule.rejects(text).eqNullSafe(True) for rule in rules), lit(False)]
    clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
    return F.array(
        *(struct(clock.alias("clock"), result.alias("rejected")) for result in results)
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated trigrams in O(n log n) time.

    Each trigram is encoded as a long with its hash in the high 32 bits and its position in the low 32 bits.
    Sorting makes equal hashes adjacent, so only those candidates need their words compared.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _NGRAM_SIZE)),
        ]

    starts = F.slice(words, 1, greatest(size(words) - (_NGRAM_SIZE - 1), lit(0)))
    hashed = transform(
        starts,
        lambda _, start: shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidate_starts = transform(
        _filter_repeated_values(hashed, lambda code: shiftright(code, 32)),
        lambda code: code.bitwiseAND(0x7FFFFFFF).cast("int"),
    )
    ngrams = transform(
        candidate_starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )

    def count_covered_words(repeats: Column) -> Column:
        increments = transform(
            repeats,
            lambda start, i: least(start - get(repeats, i - 1), lit(_NGRAM_SIZE)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    return bind_once(
        sort_array(_filter_repeated_values(ngrams, lambda ngram: ngram.words).start),
        count_covered_words,
    )


def _filter_repeated_values(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. The values must sort by that key first."""
    return bind_once(
        sort_array(values),
        lambda ordered: F.filter(
            ordered,
            lambda value, i: (key(value) == key(get(ordered, i - 1)))
            | (key(value) == key(get(ordered, i + 1))),
        ),
    )
