"""Bitmap sets of integer ids for filtering a large table without shuffling it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bit_xor, col, count, expr

from tillhouse.operators.stages import broadcast_if_small

# Sentinel word index for null; no real id maps to it.
_NULL_WORD = 2**62


class IdSet:
    """A set of ids stored as one bitmask per 64 consecutive ids. Null is treated as a regular id.

    This makes millions of sequentially assigned ids small enough to broadcast. The filtered table is
    shuffled only if the masks are too large to broadcast.
    """

    def __init__(self, masks: DataFrame) -> None:
        self._masks = broadcast_if_small(masks.toDF("set_word", "set_mask"))

    @classmethod
    def of(cls, df: DataFrame, id_column: str) -> IdSet:
        """Build the set of ids that occur in ``df``."""
        return cls(df.groupBy(_word_index(id_column)).agg(bit_or(_bit_mask(id_column))))

    @classmethod
    def possibly_repeated(cls, df: DataFrame, id_column: str) -> IdSet:
        """Build the set of duplicate ids, plus any id that shares a bitmap word with one occurring more than twice.

        An id with an even row count has at least two rows, and any other has at least one. If those minimums
        add up to the word's row count, only the ids with even counts are duplicates.
        """
        bit_mask = _bit_mask(id_column)
        bitmap_words = df.groupBy(_word_index(id_column).alias("word")).agg(
            count("*").alias("rows"),
            bit_or(bit_mask).alias("seen"),
            bit_xor(bit_mask).alias("odd"),
        )
        candidate_mask = (
            "if(rows = bit_count(seen) + bit_count(seen ^ odd), seen ^ odd, seen)"
        )
        return cls(
            bitmap_words.filter("rows > bit_count(seen)").selectExpr(
                "word", candidate_mask
            )
        )

    def within(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the rows whose id is in the set (semi join)."""
        return df.join(self._masks, _contains_id(id_column), "left_semi")

    def outside(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the rows whose id is not in the set (anti join)."""
        return df.join(self._masks, _contains_id(id_column), "left_anti")


def _word_index(id_column: str) -> Column:
    return expr(f"coalesce(shiftright(bigint({id_column}), 6), {_NULL_WORD})")


def _bit_mask(id_column: str) -> Column:
    return expr(f"shiftleft(1L, int(coalesce({id_column}, 0) & 63))")


def _contains_id(id_column: str) -> Column:
    return (_word_index(id_column) == col("set_word")) & (
        _bit_mask(id_column).bitwiseAND(col("set_mask")) != 0
    )
