"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

1. Compute a HyperMinHash sketch of each text and collapse identical shingle sets into one representative.
2. Bucket the representatives by LSH band and cluster candidates using the collision-corrected Jaccard estimate
   with a wide error margin. No text is shuffled up to this point.
3. Shuffle the candidate texts by cluster and verify each link against the full shingle sets.

Steps 2 and 3 use :mod:`tillhouse.llm.linking`, so no bucket or cluster is truncated, expanded into all pairs or
loaded by a single task. An oversized bucket of texts that are similar but not near-duplicates becomes one cluster
without pairwise checks, and :mod:`tillhouse.llm.rare_shingles` splits that cluster before its texts are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillhouse.llm import hyperminhash
from tillhouse.llm.arrays import (
    as_lists,
    as_structs,
    pack_matrix,
    iter_chunks,
    unpack_matrix,
)
from tillhouse.llm.linking import as_edges, link_within_groups
from tillhouse.llm.rare_shingles import label_by_rare_shingles
from tillhouse.llm.workers import prepare
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import broadcast_if_few, materialize

_DOCUMENT_KEY = ["doc_id", "digest"]
_MAX_ID = 2**63 - 1
_PAIR_BATCH_SIZE = 2048

# A pair remains a candidate if its estimate is at most this many standard deviations below the threshold.
_ESTIMATE_MARGIN = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    ``miss_rate`` is the approximate LSH false negative rate at the threshold; it is far lower for more similar pairs.
    Each task compares a block of up to about ``cell_members`` members, or ``cell_bytes`` of text, with another.
    """

    shingle_words: int = 5
    threshold: Fraction | float = 0.8
    miss_rate: float = 1e-4
    cell_members: int = 256
    cell_bytes: int = 8 * 1024 * 1024

    def __post_init__(self) -> None:
        # Parse floats from their decimal string so that 0.8 matches sets with a similarity of exactly 4/5.
        object.__setattr__(
            self, "threshold", Fraction(str(self.threshold)).limit_denominator(10**6)
        )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` flags rows with that id.
    Null ids sort last. Each row is matched on its own text, even when ids are duplicated.
    Matching ignores ASCII case. A text with too few words forms one shingle, and one with no words matches nothing.
    """
    return _assign_components(documents, config).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row with the smallest id from each :func:`find_near_duplicate_groups` group."""
    duplicate_keys = broadcast_if_few(
        _assign_components(documents, config)
        .groupBy(
            *_DOCUMENT_KEY,
            expr("doc_id <=> component_id AND digest = component_digest").alias(
                "stays"
            ),
        )
        .count()
        .filter("NOT stays OR count > 1")
    )
    rows = documents.select("doc_id", _text_digest(), struct("*").alias("document"))
    deduped = lookup_join(
        rows, duplicate_keys.filter("stays"), _DOCUMENT_KEY, "left_semi"
    ).dropDuplicates(_DOCUMENT_KEY)
    return (
        lookup_join(rows, duplicate_keys, _DOCUMENT_KEY, "left_anti")
        .unionByName(deduped)
        .select("document.*")
    )


def _assign_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    prepare(documents.sparkSession)
    sketches = materialize(
        documents.select(
            "doc_id", _text_digest(), _text_sketch(config).alias("sketch")
        ).select(*_DOCUMENT_KEY, "sketch.*")
    )
    unique_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "registers")
        .agg(*_first_document_aggregates("doc_id", "digest"))
        .withColumn("id", monotonically_increasing_id())
    )
    links = _verify_candidate_links(
        documents, unique_sets, _find_candidate_clusters(unique_sets, config), config
    )
    with_roots = unique_sets.join(
        connected_components(links).withColumnRenamed("node", "id"), "id", "left"
    ).select("fingerprint", *_DOCUMENT_KEY, coalesce("root", "id").alias("root"))
    canonical_docs = with_roots.groupBy("root").agg(
        *_first_document_aggregates("component_id", "component_digest")
    )
    component_lookup = lookup_join(
        with_roots.select("fingerprint", "root"), canonical_docs, "root"
    ).drop("root")
    rows = sketches.drop("registers")
    empty_docs = rows.filter("n_shingles = 0").withColumns(
        {"component_id": rows.doc_id, "component_digest": rows.digest}
    )
    return lookup_join(
        rows.filter("n_shingles > 0"), component_lookup, "fingerprint"
    ).unionByName(empty_docs)


def _find_candidate_clusters(
    unique_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``id`` and cluster (``group``) of each shingle set that has a candidate match."""
    band_rows = hyperminhash.rows_per_band(float(config.threshold), config.miss_rate)

    @arrow_udf("array<long>")
    def band_keys_udf(registers: pa.Array) -> pa.Array:
        return as_lists(
            hyperminhash.band_keys(
                unpack_matrix(registers, np.uint16, hyperminhash.BUCKETS), band_rows
            )
        )

    def make_predicate(
        table: pa.Table,
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        registers = unpack_matrix(table["registers"], np.uint16, hyperminhash.BUCKETS)
        return _make_sketch_predicate(
            registers, table["n_shingles"].to_numpy(), config.threshold
        )

    members = unique_sets.select(
        explode(band_keys_udf("registers")).alias("group"),
        "id",
        lit(1 / config.cell_members).alias("share"),
    )
    sketches = unique_sets.select("id", "n_shingles", "registers")
    return _cluster_edges(
        link_within_groups(members, sketches, make_predicate, link_crowds=as_edges)
    )


def _cluster_edges(edges: DataFrame) -> DataFrame:
    return (
        connected_components(edges)
        .selectExpr("explode(array(node, root)) AS id", "root AS group")
        .distinct()
    )


def _verify_candidate_links(
    documents: DataFrame,
    unique_sets: DataFrame,
    clusters: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    candidates = broadcast_if_few(
        unique_sets.select("id", *_DOCUMENT_KEY).join(clusters, "id")
    )
    texts = materialize(
        lookup_join(
            documents.select("doc_id", _text_digest(), "text"),
            candidates,
            _DOCUMENT_KEY,
            "inner",
        )
        .select("group", "id", "text")
        .distinct()
    )
    share = greatest(
        octet_length("text") / config.cell_bytes, lit(1 / config.cell_members)
    )
    members = texts.select("group", "id", share.alias("share"))
    items = texts.drop("group")

    def make_predicate(
        table: pa.Table,
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        return _make_jaccard_predicate(table["text"], config)

    def link_oversized_groups(oversized: DataFrame) -> DataFrame:
        shingle_sets = items.join(oversized, "id", "left_semi").select(
            "id", _text_shingles(config).alias("shingles")
        )
        subclusters = _cluster_edges(
            as_edges(label_by_rare_shingles(shingle_sets, config.threshold))
        )
        return link_within_groups(
            materialize(members.drop("group").join(subclusters, "id")),
            items,
            make_predicate,
        )

    return link_within_groups(members, items, make_predicate, link_oversized_groups)


def _make_sketch_predicate(
    registers: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    min_estimate = threshold - (
        _ESTIMATE_MARGIN * (threshold * (1 - threshold) / hyperminhash.BUCKETS) ** 0.5
        + 1e-9
    )

    def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        smaller = np.minimum(sizes[left], sizes[right])
        larger = np.maximum(sizes[left], sizes[right])
        mask = smaller * threshold.denominator >= larger * threshold.numerator
        candidate_indices = np.flatnonzero(mask)
        for pairs in np.split(
            candidate_indices,
            range(_PAIR_BATCH_SIZE, len(candidate_indices), _PAIR_BATCH_SIZE),
        ):
            size_ratio = smaller[pairs] / larger[pairs]
            estimate = hyperminhash.estimate_jaccard(
                registers[left[pairs]], registers[right[pairs]], size_ratio
            )
            mask[pairs] = estimate >= min_estimate
        return mask

    return predicate


def _make_jaccard_predicate(
    texts: pa.ChunkedArray, config: SimilarityConfig
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    shingle_sets, sketches, threshold = [], [], config.threshold
    for _, chunk in iter_chunks(texts.combine_chunks()):
        hashes, offsets = hyperminhash.shingle_sets(chunk, config.shingle_words)
        shingle_sets += np.split(hashes, offsets[1:-1])
        sketches.append(hyperminhash.sketch(hashes, offsets))
    prefilter = _make_sketch_predicate(
        np.concatenate(sketches), np.array([len(s) for s in shingle_sets]), threshold
    )

    def meets_threshold(left: int, right: int) -> bool:
        merged = np.sort(
            np.concatenate((shingle_sets[left], shingle_sets[right])), kind="stable"
        )
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return (
            overlap * threshold.denominator
            >= (len(merged) - overlap) * threshold.numerator
        )

    def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = prefilter(left, right)
        mask[np.flatnonzero(mask)] = list(
            map(meets_threshold, left[mask].tolist(), right[mask].tolist())
        )
        return mask

    return predicate


def _text_sketch(config: SimilarityConfig) -> Column:
    def sketch_chunk(texts: pa.Array) -> pa.Array:
        hashes, offsets = hyperminhash.shingle_sets(texts, config.shingle_words)
        return as_structs(
            n_shingles=np.diff(offsets),
            fingerprint=pa.array(
                [
                    xxh3_128_digest(hashes[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ]
            ),
            registers=pack_matrix(hyperminhash.sketch(hashes, offsets)),
        )

    @arrow_udf("n_shingles long, fingerprint binary, registers binary")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_chunk(chunk) for _, chunk in iter_chunks(texts)]
        )

    return sketch_udf("text")


def _text_shingles(config: SimilarityConfig) -> Column:
    @arrow_udf("array<long>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            hyperminhash.shingle_sets(chunk, config.shingle_words)
            for _, chunk in iter_chunks(texts)
        )
        return pa.concat_arrays(
            [
                as_lists(hashes.view(np.int64), offsets)
                for hashes, offsets in shingle_sets
            ]
        )

    return shingles_udf("text")


def _text_digest() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return xxhash64("text").alias("digest")


def _first_document_aggregates(id_alias: str, digest_alias: str) -> list[Column]:
    digest = min_by("digest", coalesce("doc_id", lit(_MAX_ID)))
    return [F.min("doc_id").alias(id_alias), digest.alias(digest_alias)]
