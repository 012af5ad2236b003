"""Score texts with count-based language models that are too large for one machine.

A model represents a text as a sequence of events, such as words or bytes in context, each with a 64-bit key.
All counts stay in a DataFrame. The log probabilities of a bounded number of frequent events are also broadcast,
so nearly all events are scored map-side. Only the remaining rare events are joined with the counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    log2,
    monotonically_increasing_id,
    rint,
    struct,
    zeroifnull,
)

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    as_lists,
    as_structs,
    lengths_to_offsets,
    iter_chunks,
    row_sums,
    run_starts,
)
from tillhouse.llm.words import hash_words
from tillhouse.llm.workers import prepare
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import materialize, materialize_and_measure

# Yields the texts' event keys in order, in bounded chunks. Each chunk comes with the offsets of all texts.
EventExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]

# A task flushes its partial counts once it buffers more than this many distinct keys.
_MAX_BUFFERED_KEYS = 2_000_000

# An event below this relative frequency occurs about once per task, so it is not worth broadcasting.
_RARE_FREQUENCY_THRESHOLD = 1e-7

# Log probabilities are rounded to multiples of this so that their sums do not depend on row order.
_COST_QUANTISATION_STEP = 2.0**-36

_END_OF_TEXT = 0


@dataclass(frozen=True)
class Model:
    """A count-based language model. ``counts`` holds the ``key`` and count ``n`` of each training event.

    ``price`` takes distinct ``key`` values and adds their ``log10`` probability and a ``known`` flag.
    """

    events: EventExtractor
    counts: DataFrame
    price: Callable[[DataFrame], DataFrame]


class _CostTable:
    """Log probabilities sorted by a bijective key hash. A prefix index resolves most lookups in one probe."""

    def __init__(self, keys: np.ndarray, log_probs: np.ndarray) -> None:
        hashes = keys.view(np.uint64) * GOLDEN_GAMMA
        order = hashes.argsort()
        self.hashes = np.append(hashes[order], ~np.uint64(0))
        self.prices = np.append(log_probs[order], 0.0)
        self.shift = 63 - len(keys).bit_length()

    @cached_property
    def directory(self) -> np.ndarray:
        prefixes = np.arange(1 << (64 - self.shift), dtype=np.uint64) << self.shift
        return np.searchsorted(self.hashes, prefixes).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's log probability (0 if missing) and the indices of the missing keys."""
        targets = keys.view(np.uint64) * GOLDEN_GAMMA
        slots = self.directory.take((targets >> self.shift).view(np.int64))
        pending = mismatched = np.flatnonzero(self.hashes.take(slots) != targets)
        while len(pending := pending[self.hashes[slots[pending]] < targets[pending]]):
            slots[pending] += 1
        missing = mismatched[self.hashes[slots[mismatched]] != targets[mismatched]]
        slots[missing] = -1
        return self.prices.take(slots), missing


def count_events(documents: DataFrame, extract_events: EventExtractor) -> DataFrame:
    """Return the exact count ``n`` of each ``key`` across all texts, including duplicate rows."""
    prepare(documents.sparkSession)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = empty = np.zeros(0, np.int64)
        for chunk_keys, _ in (
            chunk for batch in batches for chunk in extract_events(batch["text"])
        ):
            keys, counts = _merge_counts(
                keys, counts, *np.unique(chunk_keys, return_counts=True)
            )
            if len(keys) > _MAX_BUFFERED_KEYS:
                yield pa.record_batch({"key": keys, "n": counts})
                keys = counts = empty
        yield pa.record_batch({"key": keys, "n": counts})

    return (
        documents.select("text")
        .mapInArrow(count_partition, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def train_unigram(documents: DataFrame) -> tuple[Model, int]:
    """Train the baseline unigram model with add-one smoothing. Return it with its training token count.

    Tokens are ASCII-lowercased words plus one end-of-text token per text. With ``N`` tokens and a vocabulary
    of size ``V``, a token seen ``c`` times has probability ``(c + 1) / (N + V + 1)``.
    """
    counts, metrics = materialize_and_measure(
        count_events(documents, _iter_token_hashes),
        tokens=zeroifnull(F.sum("n")),
        kinds=count("*"),
    )
    log10 = F.log10(zeroifnull("n") + 1) - math.log10(
        metrics["tokens"] + metrics["kinds"] + 1
    )

    def score_keys(keys: DataFrame) -> DataFrame:
        return keys.join(counts, "key", "left").select(
            "key", log10.alias("log10"), isnotnull("n").alias("known")
        )

    return Model(_iter_token_hashes, counts, score_keys), metrics["tokens"]


def score_documents(
    documents: DataFrame,
    models: Mapping[str, Model],
    max_broadcast_keys: int = 1_500_000,
) -> DataFrame:
    """Return ``doc_id`` and a struct per model name with ``events`` and ``known`` counts and ``log10`` probability.

    At most ``max_broadcast_keys`` log probabilities are broadcast per model, at 16 bytes each; the limit does
    not affect the result. Each row is scored independently, even if its id is null or duplicated.
    """
    prepare(documents.sparkSession)
    partial_cols = [
        _score_frequent_events(model, max_broadcast_keys).alias(name)
        for name, model in models.items()
    ]
    scored = partial_scores = materialize(
        documents.select(
            "doc_id",
            monotonically_increasing_id().alias("row"),
            struct(*partial_cols).alias("partial"),
        )
    )
    for name, model in models.items():
        partial = col("partial")[name]
        rare_events = partial_scores.select("row", explode(partial.rare).alias("key"))
        rare_scores = (
            lookup_join(
                rare_events, model.price(rare_events.select("key").distinct()), "key"
            )
            .groupBy("row")
            .agg(
                count_if("known").alias("rest_known"),
                F.sum(_quantise_cost(col("log10"))).alias("rest_log10"),
            )
        )
        total = struct(
            partial.events.alias("events"),
            (partial.settled + zeroifnull("rest_known")).alias("known"),
            (partial.log10 + zeroifnull("rest_log10")).alias("log10"),
        )
        scored = (
            scored.join(rare_scores, "row", "left")
            .withColumn(name, total)
            .drop("rest_known", "rest_log10")
        )
    return scored.select("doc_id", *models)


def _score_frequent_events(model: Model, limit: int) -> Column:
    """Return a struct with the log probability of a text's frequent events and the keys of its ``rare`` events."""
    frequent = (
        model.price(_select_most_frequent(model.counts, limit))
        .select("key", _quantise_cost(col("log10")))
        .toArrow()
    )
    table = _CostTable(frequent[0].to_numpy(), frequent[1].to_numpy())
    table_bc = model.counts.sparkSession.sparkContext.broadcast(table)
    extract_events = model.events

    @arrow_udf("events long, settled long, log10 double, rare array<long>")
    def score_batch(texts: pa.Array) -> pa.Array:
        n_events = np.zeros(len(texts), np.int64)
        n_missing = np.zeros(len(texts), np.int64)
        log10 = np.zeros(len(texts))
        rare_chunks = [np.zeros(0, np.int64)]
        for keys, offsets in extract_events(texts):
            log_probs, missing = table_bc.value.find(keys)
            rare_chunks.append(keys[missing])
            n_events += np.diff(offsets)
            n_missing += np.diff(np.searchsorted(missing, offsets))
            log10 += row_sums(log_probs, offsets, np.float64)
        rare_keys = as_lists(np.concatenate(rare_chunks), lengths_to_offsets(n_missing))
        return as_structs(
            events=n_events, settled=n_events - n_missing, log10=log10, rare=rare_keys
        )

    return score_batch("text")


def _select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent keys, excluding rare ones. A histogram avoids a global sort."""
    level = floor(8 * log2("n"))
    by_level = counts.groupBy(level.alias("level")).agg(
        count("*").alias("keys"), F.sum("n").alias("events")
    )
    histogram = sorted(by_level.collect(), reverse=True)
    running_totals = accumulate(row["keys"] for row in histogram)
    cutoff_level = next(
        (row.level for row, total in zip(histogram, running_totals) if total > limit),
        -1,
    )
    is_rare = col("n") < _RARE_FREQUENCY_THRESHOLD * sum(
        row.events for row in histogram
    )
    return counts.filter((level > cutoff_level) & ~is_rare).select("key")


def _quantise_cost(log_prob: Column) -> Column:
    return rint(log_prob / _COST_QUANTISATION_STEP) * _COST_QUANTISATION_STEP


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, new_keys: np.ndarray, new_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate((keys, new_keys))
    counts = np.concatenate((counts, new_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(run_starts(keys))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _iter_token_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start, chunk in iter_chunks(texts):
        hashes, offsets = hash_words(chunk)
        tokens = np.insert(hashes.view(np.int64), offsets[1:], _END_OF_TEXT)
        yield tokens, np.pad(
            offsets + np.arange(len(offsets)),
            (start, len(texts) - start - len(chunk)),
            "edge",
        )
