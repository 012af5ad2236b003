"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into shards of a few thousand, and each shard is packed by an island-model grouping
genetic algorithm. Each island is a Spark group and each epoch is a stage. The shuffle between epochs migrates
each island's best packing to the next island. The search uses only piece lengths.
The least-filled sequences from all shards are then repacked together with the same algorithm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import as_lists, lengths_to_offsets, pack, concat_ranges
from tillhouse.llm.grouping_search import Island
from tillhouse.llm.tokens import BatchTokenizer
from tillhouse.llm.vocabularies import Vocabulary
from tillhouse.llm.workers import prepare
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.stages import materialize, materialize_and_measure


@dataclass(frozen=True)
class PackingConfig:
    """Search settings for each shard of about ``shard_pieces`` pieces.

    Each island produces ``generations`` offspring per epoch.
    """

    shard_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    generations: int = 8
    population: int = 4
    seed: int = 0


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (packed little-endian uint32).
    Only a document's last piece may be shorter. Empty or null text yields one piece containing just ``end_id``.
    Every row is processed, regardless of its id.
    """
    broadcast_vocabulary = prepare(documents.sparkSession).sparkContext.broadcast(
        vocabulary
    )

    def build_piece_batch(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        rows = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        length = np.minimum(n_tokens[rows] - piece * capacity, capacity)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(rows),
                "piece": piece.astype(np.int32),
                "start": piece * capacity,
                "length": length,
                "ids": pack(
                    np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
                    lengths_to_offsets(length),
                ),
            }
        )

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(BatchTokenizer(broadcast_vocabulary.value)) as tokenizer:
            for batch in batches:
                yield build_piece_batch(batch["doc_id"], *tokenizer.ids(batch["text"]))

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Bin-pack pieces into sequences, adding or replacing the ``sequence_id`` and ``offset`` columns.

    ``length`` must be between 1 and ``capacity``. Sequences are filled contiguously from offset 0. Other columns
    are preserved, and duplicate rows are placed separately. The search is seeded, so task retries are deterministic.
    """
    prepare(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    indexed_pieces, metrics = materialize_and_measure(
        pieces.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("row")
        ),
        rows=count("*"),
        fitting=count_if(col("piece.length").between(1, capacity)),
    )
    if metrics["fitting"] < metrics["rows"]:
        raise ValueError(f"Every piece needs a length between 1 and {capacity}.")
    shard_count = max(1, ceil(metrics["rows"] / config.shard_pieces))
    shard = pmod(xxhash64("row", lit(config.seed)), lit(shard_count))
    item = struct(col("piece.length").cast("int").alias("size"), "row")
    shards = indexed_pieces.groupBy(shard.alias("shard")).agg(
        sort_array(collect_list(item)).alias("items")
    )
    offset_window = (
        Window.partitionBy("shard", "bins")
        .orderBy(desc("items"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placements = (
        shards.join(_select_best_packings(shards, capacity, config), "shard")
        .select("shard", inline(arrays_zip("items", "bins")))
        .select(
            "shard",
            "items.*",
            (shiftleft("shard", 32) + col("bins")).alias("sequence_id"),
            zeroifnull(F.sum("items.size").over(offset_window)).alias("offset"),
        )
    )
    if 1 < shard_count < metrics["rows"]:
        placements = _repack_remainders(
            materialize(placements), shard_count << 32, capacity, config
        )
    return indexed_pieces.join(placements, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _repack_remainders(
    placements: DataFrame, first_free_id: int, capacity: int, config: PackingConfig
) -> DataFrame:
    """Repack each shard's least-filled sequence, as a single block, into sequences shared across shards."""
    block_lengths = placements.groupBy("shard", col("sequence_id").alias("block")).agg(
        F.sum("size").alias("length")
    )
    repacked = pack_pieces(
        first_per_key(block_lengths, ["shard"], ["length", "block"]), capacity, config
    ).selectExpr(
        "block AS sequence_id",
        f"sequence_id + {first_free_id} AS pool",
        "offset AS shift",
    )
    return placements.join(materialize(repacked), "sequence_id", "left").selectExpr(
        "row",
        "coalesce(pool, sequence_id) AS sequence_id",
        "offset + zeroifnull(shift) AS offset",
    )


def _select_best_packings(
    shards: DataFrame, capacity: int, config: PackingConfig
) -> DataFrame:
    packings = shards.select(
        "shard",
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        col("items.size").alias("sizes"),
        lit(None).cast("array<int>").alias("bins"),
    )
    for epoch in range(config.epochs):
        packings = _run_epoch(packings, epoch, capacity, config)
    return first_per_key(packings, ["shard"], [array_max("bins"), "bins"]).select(
        "shard", "bins"
    )


def _run_epoch(
    packings: DataFrame, epoch: int, capacity: int, config: PackingConfig
) -> DataFrame:
    """Evolve each island, keeping its survivors and migrating a copy of the best one to the next island."""

    def evolve_island(group: pa.Table) -> pa.Table:
        shard_id = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        sizes = group["sizes"][0].values.to_numpy()
        initial_population = sorted(
            (bins.values.to_numpy() for bins in group["bins"].drop_null()),
            key=np.ndarray.tobytes,
        )
        island = Island(
            sizes,
            capacity,
            np.random.default_rng([config.seed, shard_id, island_id, epoch]),
        )
        survivors = island.evolve(
            initial_population, config.population, config.generations
        )
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % config.islands
        ]
        return pa.table(
            {
                "shard": np.full(len(target_islands), shard_id),
                "island": np.array(target_islands, np.int32),
                "sizes": as_lists(np.tile(sizes, (len(target_islands), 1))),
                "bins": as_lists(np.array([*survivors, survivors[0]], np.int32)),
            }
        )

    schema = "shard long, island int, sizes array<int>, bins array<int>"
    return packings.groupBy("shard", "island").applyInArrow(evolve_island, schema)
