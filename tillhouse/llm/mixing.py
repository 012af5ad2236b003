"""Mix sources to target weights using systematic sampling (Madow 1949).

Within a source, the cumulative sum of expected copies, shifted by one random offset, assigns each document an
interval. A document is emitted once for every integer in its interval. Documents are sorted by size, so a
source's sampled word count differs from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.words import count_words
from tillhouse.llm.workers import prepare
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.stages import broadcast_if_few, materialize

# Expected copies are decimals with this scale, so their prefix sums are exact regardless of summation order.
_WEIGHT_SCALE = 12


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``budget`` times the total word count is allocated across sources by weight, with each source capped at
    ``max_epochs`` times its own word count.

    ``weights`` maps sources to weights, with unlisted sources defaulting to 0. It may instead be a sequence of
    weights assigned round-robin to the sources in code point order, with the null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target``, ``copies`` and
    ``taken`` (sampled word count).

    Null is treated as a regular source. A source with no words gets target 0 and no copies. Copies are split
    evenly across rows with the same id, source and text. The plan depends only on the input rows and the config.
    """
    duplicate_index = explode(sequence(lit(0), col("rows") - 1))
    return (
        _sample_document_copies(documents, config)
        .withColumn("turn", duplicate_index)
        .withColumn("copies", expr("(copies + turn) div rows"))
        .selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            "copies * size AS taken",
        )
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows selected by :func:`plan_mix` with all their columns, repeated once per sampled copy."""
    copy_counts = broadcast_if_few(
        _sample_document_copies(documents, config)
        .filter("copies > 0")
        .select("doc_id", "digest", "rows", "copies")
    )
    keyed_documents = documents.select(
        "doc_id",
        _document_digest(config).alias("digest"),
        struct("*").alias("document"),
    )
    unique_documents = lookup_join(
        keyed_documents, copy_counts.filter("rows = 1"), ["doc_id", "digest"], "inner"
    )
    deduplicated_documents = lookup_join(
        keyed_documents, copy_counts.filter("rows > 1"), ["doc_id", "digest"], "inner"
    ).dropDuplicates(["doc_id", "digest"])
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        unique_documents.unionByName(deduplicated_documents)
        .select("document", copy_index)
        .select("document.*")
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``source``, ``source_size`` and ``target``: the weight times a shared scale factor, up to the cap.

    Sources reach their caps in order of cap-to-weight ratio. Capping any prefix of that order and allocating
    the remaining budget by weight never overestimates the scale factor, so the maximum over prefixes is correct.
    """
    weighted_sources = materialize(
        _with_weights(sources, config).withColumn(
            "cap", col("source_size") * config.max_epochs
        )
    )
    total_words = weighted_sources.agg(zeroifnull(F.sum("source_size"))).first()[0]
    active_sources = weighted_sources.filter("weight > 0").withColumn(
        "fill", expr("cap / double(weight)")
    )
    candidate_factor = (
        total_words * config.budget - expr("double(running_cap - cap)")
    ) / expr("double(overall_weight - running_weight + weight)")
    scale_factor = (
        with_running_totals(active_sources, ["fill", "source"], ["cap", "weight"])
        .agg(F.max(candidate_factor))
        .first()[0]
    )
    target = least(
        col("cap").cast("double"), col("weight").cast("double") * (scale_factor or 0.0)
    )
    return weighted_sources.select("source", "source_size", target.alias("target"))


def _sample_document_copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Sample the number of ``copies`` of each distinct document, as a total across its duplicate ``rows``."""
    prepare(documents.sparkSession)
    word_count = arrow_udf(count_words, "long")("text")
    document_sizes = materialize(
        documents.select(
            "doc_id",
            "source",
            _document_digest(config).alias("digest"),
            word_count.alias("size"),
        )
        .groupBy("doc_id", "source", "digest", "size")
        .agg(count("*").alias("rows"))
    )
    targets = compute_source_targets(
        document_sizes.groupBy("source").agg(expr("sum(size * rows) AS source_size")),
        config,
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size")).cast(
        f"decimal(18, {_WEIGHT_SCALE})"
    )
    expected_copies = (sampling_rate * col("rows").cast("decimal(13, 0)")).cast(
        f"decimal(26, {_WEIGHT_SCALE})"
    )
    running_totals = with_running_totals(
        lookup_join(document_sizes, targets, "source").withColumn(
            "expected", expected_copies
        ),
        ["size", "digest", "doc_id"],
        ["expected"],
        ["source"],
    )
    offset = expr(
        f"pmod(xxhash64(source, {config.seed}), {10**_WEIGHT_SCALE}) * 1e-{_WEIGHT_SCALE}BD"
    )
    interval_end = col("running_expected") + offset.cast(
        f"decimal({_WEIGHT_SCALE}, {_WEIGHT_SCALE})"
    )
    interval_end = interval_end.cast(f"decimal(30, {_WEIGHT_SCALE})")
    return running_totals.withColumn(
        "copies",
        (floor(interval_end) - floor(interval_end - col("expected"))).cast("long"),
    )


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in config.weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        sources = with_running_totals(
            sources.withColumn("place", lit(1)), [asc_nulls_last("source")], ["place"]
        )
        weight = lit([float(value) for value in config.weights])[
            (col("running_place") - 1) % len(config.weights)
        ]
    return sources.select(
        "source",
        "source_size",
        weight.cast(f"decimal(24, {_WEIGHT_SCALE})").alias("weight"),
    )


def _document_digest(config: MixConfig) -> Column:
    """Return a seeded hash that distinguishes documents sharing an id and randomly orders those of equal size."""
    return xxhash64(
        "doc_id", isnull("source"), "source", isnull("text"), "text", lit(config.seed)
    )
