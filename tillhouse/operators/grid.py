"""2D grid partitioning for joining values to both sides of key pairs without shuffling a value once per pair."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64


def compute_grid_side(spark: SparkSession, min_side: float = 1) -> int:
    """Return the side length of a square grid with about one cell per core."""
    return max(round(sqrt(spark.sparkContext.defaultParallelism)), ceil(min_side), 2)


@dataclass(frozen=True)
class PartitionGrid:
    """A square grid of partitions. A pair's ``left`` keys hash to the row of its ``cell``, and ``right`` to the column.

    Each key's value is replicated to ``side`` cells regardless of its pair count, and a hot key's pairs are
    spread across those cells. Each cell holds the values of about ``1 / side`` of the keys in memory.
    """

    side: int
    left: tuple[str, ...]
    right: tuple[str, ...]

    def place(self, pairs: DataFrame) -> DataFrame:
        """Assign each pair a ``cell`` and repartition by it."""
        return self._dealt(
            pairs, self._line(self.left) * self.side + self._line(self.right)
        )

    def join_left(self, partitioned: DataFrame, values: DataFrame) -> DataFrame:
        """Join the output of :meth:`place` with ``values`` on the left keys, without reshuffling the pairs."""
        first_cell = self._line(self.left) * self.side
        return self._joined(
            partitioned,
            values,
            self.left,
            sequence(first_cell, first_cell + self.side - 1),
        )

    def join_right(self, partitioned: DataFrame, values: DataFrame) -> DataFrame:
        """Like :meth:`join_left`, but join on the right keys."""
        cells = sequence(self._line(self.right), lit(self.side**2 - 1), lit(self.side))
        return self._joined(partitioned, values, self.right, cells)

    def _line(self, keys: tuple[str, ...]) -> Column:
        return pmod(xxhash64(*keys), lit(self.side)).cast("int")

    def _dealt(self, df: DataFrame, cell: Column) -> DataFrame:
        return df.withColumn("cell", cell).repartitionById(self.side**2, "cell")

    def _joined(
        self,
        partitioned: DataFrame,
        values: DataFrame,
        keys: tuple[str, ...],
        cells: Column,
    ) -> DataFrame:
        return partitioned.join(
            self._dealt(values, explode(cells)).hint("shuffle_hash"), ["cell", *keys]
        )
