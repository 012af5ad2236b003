"""Prefix filtering (Xiao et al. 2008): similar sets must share at least one of their rarest elements.

Pages generated from the same template collide in LSH buckets without being near-duplicates. Their shared
boilerplate shingles are frequent, so blocking on the rarest shingles separates them with no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number, size

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import materialize


def label_by_rare_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``id``, ``label``) rows connecting all potentially similar sets, given ``id`` and distinct ``shingles``.

    Two sets that meet the Jaccard threshold ``t`` overlap in at least ``t`` of the larger set and ``2t / (1 + t)``
    of the smaller. With shingles ranked by descending frequency, their rarest shared shingle is therefore at least
    that far into each set's ranking. For each such shingle, a set is linked to a single anchor set, so the output
    has no more rows than the input has shingles.
    """
    postings = shingle_sets.select(
        "id",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_rank = (
        row_number()
        .over(Window.partitionBy("id").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    rare_postings = materialize(
        lookup_join(postings, shared_shingles, "shingle", "inner")
        .withColumn("place", frequency_rank)
        .filter(_is_past_prefix(threshold))
        .select(
            "id",
            "shingle",
            _is_past_prefix(2 * threshold / (1 + threshold)).alias("as_smaller"),
        )
    )
    anchors = (
        rare_postings.filter("as_smaller")
        .groupBy("shingle")
        .agg(F.min("id").alias("label"))
    )
    return lookup_join(rare_postings, anchors, "shingle", "inner").select("id", "label")


def _is_past_prefix(fraction: Fraction) -> Column:
    return col("place") * fraction.denominator >= col("size") * fraction.numerator
