"""Byte-level prediction by partial matching (PPM; Cleary and Witten 1984) with Moffat's escape method C.

In a context observed ``total`` times with ``kinds`` distinct next symbols, a symbol seen ``n`` times has
probability ``n / (total + kinds)``. The remaining mass is the escape probability: the model backs off to the
context one byte shorter and excludes the symbols that the longer context would have predicted. Escaping from
the empty context falls back to a uniform distribution over the remaining symbols.

The trie is stored as a table with one row per node. A node's key encodes its path at nine bits per symbol, with
the most recent symbol in the lowest bits, so a right shift gives its parent and a bit mask gives its suffix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from tillhouse.llm.arrays import iter_ngram_windows, unpack
from tillhouse.llm.scoring import Model, count_events
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import materialize

# Bytes map to symbols 1 to 256. Symbol 0 is unused so that paths of different lengths have distinct keys.
_END, _BEGIN, _SYMBOL_BITS = 257, 258, 9
ALPHABET_SIZE = 257
MAX_ORDER = 6


def train_ppm(documents: DataFrame, order: int = 5) -> Model:
    """Train a PPM model on contexts of up to ``order`` bytes for :func:`~tillhouse.llm.scoring.score_documents`.

    Texts are read as ASCII-lowercased UTF-8 and terminated with an end-of-text symbol, so probabilities sum to 1
    over all texts. The model is not pruned. With no training rows, every symbol has probability 1/257.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")
    extract_events = partial(_iter_ngram_keys, order=order)
    leaves = materialize(count_events(documents, extract_events))
    nodes = materialize(
        _explode_suffix_lengths(leaves, order)
        .groupBy(_suffix("key", "length").alias("node"), "length")
        .agg(F.sum("n").alias("n"))
        .withColumn("context", shiftright("node", _SYMBOL_BITS))
    )
    contexts = materialize(_aggregate_contexts(nodes))
    hits = materialize(
        nodes.join(contexts, "context").select(
            "node", expr("log10(n / (total + kinds))").alias("hit")
        )
    )
    return Model(
        extract_events,
        leaves,
        partial(
            _compute_symbol_costs,
            hits=hits,
            escapes=_compute_escape_costs(contexts),
            order=order,
        ),
    )


def _aggregate_contexts(nodes: DataFrame) -> DataFrame:
    """Compute each context's ``total``, ``kinds`` and ``excluded`` (its symbols' count in the backoff context)."""
    suffix_counts = nodes.selectExpr("node AS shorter", "n AS shorter_n")
    return (
        nodes.withColumn("shorter", _suffix("node", "length - 1"))
        .join(suffix_counts, "shorter", "left")
        .groupBy("context", shiftright("shorter", _SYMBOL_BITS).alias("fallback"))
        .agg(
            F.sum("n").alias("total"),
            count("*").alias("kinds"),
            F.sum("shorter_n").alias("excluded"),
        )
    )


def _compute_escape_costs(contexts: DataFrame) -> DataFrame:
    """Compute each context's log10 escape probability, adjusted for symbol exclusion in the backoff context.

    Every symbol seen in a context also occurs in its suffix. Excluding those symbols therefore scales both hit
    and escape probabilities in the backoff context by a factor that depends only on the current context.
    """
    fallbacks = contexts.selectExpr("context AS fallback", "total + kinds AS mass")
    exclusion_factor = f"if(context = 0, 1 / greatest({ALPHABET_SIZE} - kinds, 1), mass / (mass - excluded))"
    return contexts.join(fallbacks, "fallback").selectExpr(
        "context",
        f"log10(kinds / (total + kinds) * {exclusion_factor}) AS escape_price",
    )


def _compute_symbol_costs(
    keys: DataFrame, hits: DataFrame, escapes: DataFrame, order: int
) -> DataFrame:
    """Compute each symbol's log10 probability as its hit in the longest matching context plus all prior escapes."""
    full_order = keys.join(hits.withColumnRenamed("node", "key"), "key", "left")
    suffixes = (
        _explode_suffix_lengths(full_order.filter("hit IS NULL").select("key"), order)
        .withColumn("node", _suffix("key", "length"))
        .withColumn("context", shiftright("node", _SYMBOL_BITS))
    )
    uniform_cost = when(col("length") == 1, -math.log10(ALPHABET_SIZE))
    escape_cost = F.sum(
        when(isnull("hit"), coalesce("escape_price", uniform_cost)).cast(
            "decimal(18, 15)"
        )
    )
    hit_cost = max_by("hit", when(isnotnull("hit"), col("length")))
    backoff_costs = (
        lookup_join(lookup_join(suffixes, hits, "node"), escapes, "context")
        .groupBy("key")
        .agg(
            (zeroifnull(escape_cost) + zeroifnull(hit_cost)).alias("log10"),
            lit(False).alias("known"),
        )
    )
    return (
        full_order.filter("hit IS NOT NULL")
        .selectExpr("key", "hit AS log10", "true AS known")
        .unionByName(backoff_costs)
    )


def _explode_suffix_lengths(df: DataFrame, order: int) -> DataFrame:
    return df.withColumn("length", explode(sequence(lit(1), lit(order + 1))))


def _suffix(key: str, length: str) -> Column:
    return expr(f"{key} & ~shiftleft(-1L, {_SYMBOL_BITS} * ({length}))")


def _iter_ngram_keys(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = unpack(pc.ascii_lower(texts))
    for ngrams, valid_windows, row_indices in iter_ngram_windows(
        data + np.uint16(1), offsets, order + 1, _BEGIN, _END
    ):
        keys = ngrams[:, 0].astype(np.int64)
        for column in ngrams.T[1:]:
            keys <<= _SYMBOL_BITS
            keys |= column
        yield keys[valid_windows], row_indices
