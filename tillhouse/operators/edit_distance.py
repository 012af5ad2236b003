"""An exact edit-distance similarity join that avoids all-pairs comparison within large blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, levenshtein, struct

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import materialize, get_shuffle_partitions

# Deletion variants are more selective than segments, but their number grows quadratically with string length.
_LONG_TEXT_LENGTH = 40

# Up to this block size, comparing all pairs takes fewer comparisons per string than it has signatures.
_SMALL_BLOCK_SIZE = 32


def find_similar_pairs(
    df: DataFrame,
    key: str,
    text_column: str,
    blocking_keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Return key pairs ``a < b`` in the same block whose strings are within ``max_edits``, with their ``distance``.

    Identical strings are deduplicated first. Distinct strings become candidates only if they share a
    signature, which every pair within the threshold does, and are then verified by Levenshtein distance.
    """
    df = materialize(
        df.select(
            col(key).alias("key"),
            struct(*blocking_keys).alias("block"),
            col(text_column).alias("text"),
        )
    )
    multi_row_blocks = df.groupBy("block").count().filter("count > 1")
    texts = materialize(
        lookup_join(
            df.select("block", "text").distinct(), multi_row_blocks, "block", "inner"
        )
    )
    index_signatures, probe_signatures = (
        texts.repartition(get_shuffle_partitions(texts), "block", "text").selectExpr(
            "block",
            f"text AS text_{side}",
            f"explode(if(count <= {_SMALL_BLOCK_SIZE}, array(0L), array_distinct({signatures}))) AS signature",
        )
        for side, signatures in zip("ab", _build_signature_sql(max_edits), strict=True)
    )
    similar_texts = (
        index_signatures.join(probe_signatures.hint("merge"), ["block", "signature"])
        .filter("text_a < text_b")
        .select(
            "block",
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b", max_edits).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )
    pairs = similar_texts.union(texts.selectExpr("block", "text", "text", "0"))
    for side in "ab":
        keys_by_text = df.selectExpr(
            "block", f"text AS text_{side}", f"key AS key_{side}"
        )
        pairs = pairs.join(keys_by_text, ["block", f"text_{side}"])
    return pairs.filter("distance > 0 OR key_a < key_b").selectExpr(
        "least(key_a, key_b) AS a",
        "greatest(key_a, key_b) AS b",
        "bigint(distance) AS distance",
    )


def _build_signature_sql(max_edits: int) -> tuple[str, str]:
    """Build SQL for a string's index signatures and probe signatures.

    Short strings match on variants with up to ``max_edits`` deletions from each. A long string is split
    into ``max_edits + 1`` segments, one of which must appear unchanged in the other string, shifted by at
    most ``max_edits`` positions.
    """
    variants = "array(text)"
    for _ in range(max_edits):
        single_deletions = "transform(sequence(0, length(variant)), i -> left(variant, i) || substr(variant, i + 2))"
        variants = f"array_distinct(flatten(transform({variants}, variant -> {single_deletions})))"
    deletion_hashes = f"transform({variants}, variant -> xxhash64(variant))"

    def hash_segments(length: str, shift: str) -> str:
        width = f"({length} div {max_edits + 1})"
        segment_hash = f"xxhash64({length}, part, substr(text, int(part * {width} + 1 + {shift}), int({width})))"
        return f"transform(sequence(0, {max_edits}), part -> {segment_hash})"

    offsets = f"sequence(-{max_edits}, {max_edits})"
    shifted_hashes = f"flatten(transform({offsets}, shift -> {hash_segments('(length(text) + longer)', 'shift')}))"
    all_segment_hashes = f"flatten(transform({offsets}, longer -> {shifted_hashes}))"
    index_sql = f"if(length(text) <= {_LONG_TEXT_LENGTH}, {deletion_hashes}, {hash_segments('length(text)', '0')})"
    probe_sql = (
        f"if(length(text) <= {_LONG_TEXT_LENGTH + max_edits}, {deletion_hashes}, array()) || "
        f"if(length(text) > {_LONG_TEXT_LENGTH - max_edits}, {all_segment_hashes}, array())"
    )
    return index_sql, probe_sql
