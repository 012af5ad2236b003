"""Group near-duplicate embeddings by cosine similarity, using an inverted multi-index.

Each distinct vector is assigned to one cell and probes its nearest cells with its quantised code. The full
vector is shuffled only to cells with a candidate link, where exact similarities are computed. Both passes run in
bounded tiles, which spread skewed cells across tasks. A tile emits a link count and a label per vector, never
the pairs themselves. A large cluster of near-duplicates is a clique, whose links are counted without comparisons.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count_if,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from tillhouse.llm import vector_codes
from tillhouse.llm.arrays import as_lists, as_structs, pack_matrix, unpack_matrix
from tillhouse.llm.cliques import NO_CLIQUE, Cliques
from tillhouse.llm.multi_index import MultiIndex
from tillhouse.llm.workers import prepare
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import broadcast_if_few, materialize

log = logging.getLogger(__name__)

_TUNING_NEIGHBOURS = 2048
_TILE_LINKS_SCHEMA = "id long, links long, label long"

# Vectors of different dimensions are indexed separately.
_CELL_KEY = ("length", "cell")

# Unit vectors, their ids and their clique ids.
_ComparisonSide = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorSearchConfig:
    """Search settings. Vectors link at cosine similarity >= ``threshold``, and ``recall`` is the required recall.

    Codebooks are fitted on at most ``sample_rows`` vectors, targeting about ``cell_rows`` vectors per cell.
    Recall is measured by comparing ``recall_queries`` sampled vectors with all rows, adding more until
    ``linked_queries`` have a link outside their clique. A tile holds about ``tile_hosts`` vectors assigned to a cell
    and ``tile_guests`` vectors probing it. A cluster of more than ``tile_hosts`` near-duplicates is a clique.
    """

    threshold: float = 0.9
    recall: float = 0.98
    sample_rows: int = 16384
    cell_rows: int = 512
    recall_queries: int = 512
    tile_hosts: int = 1024
    tile_guests: int = 2048
    seed: int = 0
    linked_queries: int = 100


@dataclass(frozen=True)
class TunedIndex:
    """A fitted index and cliques, the number of cells probed per vector, and the recall against brute force.

    Recall covers only links outside cliques. It is ``None`` if no sampled vector has such a link.
    """

    index: MultiIndex
    cliques: Cliques
    probes: int
    measured_recall: float | None


def find_vector_duplicate_groups(
    embeddings: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows found at or above the threshold, in double precision. ``component_id`` is the
    smallest id in the connected component. Identical vectors always link, including duplicate rows. A vector has no
    links if it is null, zero or has a null or non-finite component. Vectors of different dimensions never link.
    Null ids sort last.
    """
    prepare(embeddings.sparkSession)
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    digest = expr(
        f"if({is_valid}, struct(xxhash64(embedding) AS a, xxhash64(1, embedding) AS b), NULL)"
    )
    hashed = embeddings.select("vec_id", "embedding", digest.alias("digest"))
    points = materialize(
        hashed.filter(is_valid)
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        .withColumns({"id": monotonically_increasing_id(), "length": size("embedding")})
    )
    indexed = materialize(_with_cells(points, config))
    link_stats = materialize(
        _link_within_tiles(indexed, config).unionByName(_link_within_cliques(indexed))
    )
    edges = (
        link_stats.filter("label < id")
        .selectExpr("id AS high", "label AS low")
        .distinct()
    )
    components = (
        points.drop("embedding")
        .join(link_stats.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(connected_components(edges).withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "digest",
            "vec_id",
            "copies - 1 + zeroifnull(links) AS n_links",
            "coalesce(root, id) AS root",
        )
    )
    min_ids = components.groupBy("root").agg(F.min("vec_id").alias("first"))
    return (
        lookup_join(
            hashed.drop("embedding"),
            lookup_join(components.drop("vec_id"), min_ids, "root"),
            "digest",
        )
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(first, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def tune_index(
    points: DataFrame, n_points: int, config: VectorSearchConfig = VectorSearchConfig()
) -> TunedIndex:
    """Fit an index to ``n_points`` valid vectors with a unique ``id``, and tune the probe count to the target recall.

    The initial probe count is estimated from synthetic neighbours exactly at the threshold, then doubled until
    recall is also met on the true links of the query sample. Each clique counts as one vector when fitting the
    codebooks, so it does not attract codewords that would spread it across many cells.
    """
    rng = np.random.default_rng(config.seed)
    sample_key = pmod(xxhash64(lit(config.seed), "embedding"), lit(2**40)) / 2**40
    sampled_rows = (
        points.filter(sample_key * n_points < 1.1 * config.sample_rows + 50)
        .orderBy(sample_key)
        .limit(config.sample_rows)
    )
    sampled_rows = sampled_rows.select("id", "embedding").toArrow()
    sample = _normalise_vectors(sampled_rows["embedding"])
    ids = sampled_rows["id"].to_numpy()
    cliques = Cliques.fit(
        sample, config.threshold, max(2, config.tile_hosts * len(sample) / n_points)
    )
    collapsed = cliques.collapse(sample)
    n_codewords = min(
        round((n_points * len(collapsed) / len(sample) / config.cell_rows) ** 0.5),
        len(collapsed) // 8,
    )
    index = MultiIndex.fit(collapsed, max(n_codewords, 2), rng)
    n_probes = index.probes_for(
        collapsed[:_TUNING_NEIGHBOURS], config.threshold, config.recall, rng
    )
    linked_indices = _sample_linked_queries(points, sample, ids, cliques, config)
    if not linked_indices:
        log.warning(
            "Recall is not measured: none of %d sampled vectors has a link outside a clique.",
            len(sample),
        )
        return TunedIndex(index, cliques, n_probes, None)
    queries = sample[linked_indices]
    ids = ids[linked_indices]
    while (
        recall := _measure_recall(
            points, queries, ids, index, cliques, n_probes, config.threshold
        )
    ) < config.recall:
        n_probes = min(2 * n_probes, index.cells)
    return TunedIndex(index, cliques, n_probes, recall)


def _sample_linked_queries(
    points: DataFrame,
    sample: np.ndarray,
    ids: np.ndarray,
    cliques: Cliques,
    config: VectorSearchConfig,
) -> list[int]:
    """Return indices of sampled vectors linked outside their clique, doubling the range until enough are found."""
    linked_indices, start, end = [], 0, config.recall_queries
    while start < len(sample) and len(linked_indices) < config.linked_queries:
        linked_indices += [
            start + i
            for i in _filter_linked_queries(
                points, sample[start:end], ids[start:end], cliques, config
            )
        ]
        start, end = end, 2 * end
    return linked_indices


def _filter_linked_queries(
    points: DataFrame,
    queries: np.ndarray,
    ids: np.ndarray,
    cliques: Cliques,
    config: VectorSearchConfig,
) -> list[int]:
    """Return the indices of the queries that link to any point outside their clique."""
    state_bc = points.sparkSession.sparkContext.broadcast(
        (queries, ids, cliques, cliques.assign(queries))
    )

    def find_linked_queries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queries, ids, cliques, query_cliques = state_bc.value
        has_link = np.zeros(len(queries), bool)
        for batch in batches:
            vectors = _normalise_vectors(batch["embedding"])
            batch_side = vectors, batch["id"].to_numpy(), cliques.assign(vectors)
            for start in range(0, len(queries), config.recall_queries):
                block = slice(start, start + config.recall_queries)
                query_side = queries[block], ids[block], query_cliques[block]
                has_link[block] |= _links_outside_cliques(
                    query_side, batch_side, config.threshold
                ).any(axis=1)
        yield pa.record_batch({"query": np.flatnonzero(has_link)})

    linked_queries = (
        points.select("id", "embedding")
        .mapInArrow(find_linked_queries, "query long")
        .distinct()
    )
    return sorted(row.query for row in linked_queries.collect())


def _links_outside_cliques(
    left: _ComparisonSide, right: _ComparisonSide, threshold: float
) -> np.ndarray:
    """Return a pairwise mask of the links that depend on the index. Links within a clique cannot be missed."""
    (queries, query_ids, query_cliques), (vectors, ids, cliques) = left, right
    outside_clique = (query_cliques[:, None] != cliques) | (cliques == NO_CLIQUE)
    return (
        (queries @ vectors.T >= threshold)
        & (query_ids[:, None] != ids)
        & outside_clique
    )


def _measure_recall(
    points: DataFrame,
    queries: np.ndarray,
    ids: np.ndarray,
    index: MultiIndex,
    cliques: Cliques,
    n_probes: int,
    threshold: float,
) -> float:
    """Return the lower of overall recall and mean per-query recall, for the queries' links outside cliques."""
    state_bc = points.sparkSession.sparkContext.broadcast(
        (queries, index, cliques, index.nearest_cells(queries, n_probes))
    )

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, index, cliques, query_cells = state_bc.value
        query_side = queries, ids, cliques.assign(queries)
        n_links = np.zeros(len(queries), np.int64)
        n_found = np.zeros(len(queries), np.int64)
        for batch in batches:
            vectors = _normalise_vectors(batch["embedding"])
            batch_side = vectors, batch["id"].to_numpy(), cliques.assign(vectors)
            linked = _links_outside_cliques(query_side, batch_side, threshold)
            has_link = linked.any(axis=0)
            cells = index.nearest_cells(vectors[has_link], n_probes)
            is_probed = (
                _compute_probe_mask(query_cells, cells)
                | _compute_probe_mask(cells, query_cells).T
            )
            n_links += linked.sum(axis=1)
            n_found += (linked[:, has_link] & is_probed).sum(axis=1)
        yield pa.record_batch(
            {"query": np.arange(len(queries)), "links": n_links, "found": n_found}
        )

    per_query = points.select("id", "embedding").mapInArrow(
        count_links, "query long, links long, found long"
    )
    per_query = (
        per_query.filter("links > 0")
        .groupBy("query")
        .sum("links", "found")
        .toDF("query", "links", "found")
    )
    return per_query.selectExpr(
        "coalesce(least(avg(found / links), sum(found) / sum(links)), 1D)"
    ).first()[0]


def _with_cells(points: DataFrame, config: VectorSearchConfig) -> DataFrame:
    """Add each point's ``clique`` and the ``cells`` it probes, starting with its assigned cell.

    An index is built for the most common dimension and for any other with more than ``tile_hosts`` vectors.
    For each remaining dimension, all vectors share one cell.
    """
    points = points.select("id", "copies", "embedding", "length")
    counts = dict(points.groupBy("length").count().collect())
    most_common = max(sorted(counts), key=counts.get, default=None)
    indexed_lengths = [
        length
        for length, count in counts.items()
        if length == most_common or count > config.tile_hosts
    ]
    unindexed = points.filter(~col("length").isin(indexed_lengths)).withColumns(
        {"cells": lit([0]), "clique": lit(NO_CLIQUE)}
    )
    parts = (
        _index_points(points.filter(col("length") == length), counts[length], config)
        for length in indexed_lengths
    )
    return reduce(DataFrame.unionByName, parts, unindexed)


def _index_points(
    points: DataFrame, n_points: int, config: VectorSearchConfig
) -> DataFrame:
    index_bc = points.sparkSession.sparkContext.broadcast(
        tune_index(points, n_points, config)
    )

    @arrow_udf("cells array<int>, clique int")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        tuned = index_bc.value
        vectors = _normalise_vectors(embeddings)
        cells = tuned.index.nearest_cells(vectors, tuned.probes)
        return as_structs(
            cells=as_lists(cells.astype(np.int32)), clique=tuned.cliques.assign(vectors)
        )

    return points.withColumn("located", assign_cells("embedding")).select(
        *points.columns, "located.*"
    )


def _link_within_cliques(points: DataFrame) -> DataFrame:
    """Return each clique member's count of ``links`` to other members, labelled with the clique's smallest id."""
    members = points.filter(col("clique") != NO_CLIQUE)
    clique_key = ["length", "clique"]
    totals = members.groupBy(*clique_key).agg(
        F.sum("copies").alias("rows"), F.min("id").alias("label")
    )
    return lookup_join(members, totals, clique_key, "inner").selectExpr(
        "id", "rows - copies AS links", "label"
    )


def _link_within_tiles(points: DataFrame, config: VectorSearchConfig) -> DataFrame:
    """Return each linked vector's count of ``links`` per tile, labelled with the smallest connected id in that tile."""
    threshold = config.threshold
    exploded_cells = posexplode("cells").alias("rank", "cell")

    @arrow_udf("binary")
    def encode(embeddings: pa.Array) -> pa.Array:
        return pack_matrix(vector_codes.encode(_normalise_vectors(embeddings)))

    candidate_cells = materialize(
        _group_into_tiles(
            points.withColumn("code", encode("embedding")).select("*", exploded_cells),
            ["code"],
            config,
        )
        .applyInArrow(
            lambda tile: _prefilter_tile(tile, threshold), "id long, cell int"
        )
        .groupBy("id")
        .agg(collect_set("cell").alias("promising"))
    )
    probes = (
        points.join(candidate_cells, "id")
        .select("*", exploded_cells)
        .filter("array_contains(promising, cell)")
        .withColumn("cells", expr("if(rank = 0, cells, slice(cells, 1, 1))"))
    )
    tiles = _group_into_tiles(probes, ["copies", "embedding", "cells"], config)
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, threshold), _TILE_LINKS_SCHEMA
    )


def _group_into_tiles(
    probes: DataFrame, payload_cols: list[str], config: VectorSearchConfig
) -> GroupedData:
    """Group rows into tiles that pair each vector probing a cell (query) with each vector assigned to it (target).

    Rows contain ``id``, ``payload_cols`` and ``host``, which is true for targets. A cell's targets are
    partitioned by clique (``wing``), and a query skips the partition of its own clique.
    """
    clique_counts = probes.groupBy(*_CELL_KEY, col("clique").alias("wing")).agg(
        count_if(col("rank") == 0).alias("residents"), F.count("*").alias("visitors")
    )
    n_queries = F.sum("visitors").over(Window.partitionBy(*_CELL_KEY)) - expr(
        f"if(wing = {NO_CLIQUE}, 0, visitors)"
    )
    block_counts = clique_counts.select(
        *_CELL_KEY,
        "wing",
        ceil(col("residents") / config.tile_hosts).alias("host_blocks"),
        ceil(n_queries / config.tile_guests).alias("guest_blocks"),
    )
    is_query = f"wing = {NO_CLIQUE} OR wing <> clique"
    is_target = "rank = 0 AND wing = clique"
    query_tiles = "transform(sequence(0, host_blocks - 1), b -> (b AS hosts, guest_block AS guests, false AS host))"
    target_tiles = "transform(sequence(0, guest_blocks - 1), b -> (host_block AS hosts, b AS guests, true AS host))"
    tile_assignments = (
        lookup_join(
            probes,
            broadcast_if_few(
                block_counts.filter("host_blocks > 0 AND guest_blocks > 0")
            ),
            _CELL_KEY,
            "inner",
        )
        .selectExpr(
            "*",
            "pmod(hash(id), host_blocks) AS host_block",
            "pmod(xxhash64(id), guest_blocks) AS guest_block",
        )
        .selectExpr(
            *_CELL_KEY,
            "wing",
            "id",
            *payload_cols,
            f"inline(concat(if({is_query}, {query_tiles}, array()), if({is_target}, {target_tiles}, array())))",
        )
    )
    return tile_assignments.groupBy(*_CELL_KEY, "wing", "hosts", "guests")


def _prefilter_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the queries and targets that have a candidate link in this tile, based on their quantised codes."""
    is_target = tile["host"].to_numpy()
    codes = unpack_matrix(tile["code"], np.int8, tile["length"][0].as_py())
    ids = tile["id"].to_numpy()
    has_candidate = np.zeros(len(tile), bool)
    candidate_pairs = vector_codes.may_reach_cosine(
        codes[~is_target], codes[is_target], threshold
    )
    candidate_pairs &= ids[~is_target, None] != ids[is_target]
    has_candidate[~is_target], has_candidate[is_target] = candidate_pairs.any(
        axis=1
    ), candidate_pairs.any(axis=0)
    return tile.select(["id", "cell"]).filter(has_candidate)


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compute link counts and component labels for a tile from exact cosine similarities.

    Vectors that probe each other's cells are compared twice, so their link counts only where the query id is lower.
    """
    is_target = tile["host"].to_numpy()
    queries = tile.filter(~is_target)
    targets = tile.filter(is_target)
    vectors = _normalise_vectors(tile["embedding"])
    linked = vectors[~is_target] @ vectors[is_target].T >= threshold
    linked &= queries["id"].to_numpy()[:, None] != targets["id"].to_numpy()
    query_mask = linked.any(axis=1)
    target_mask = linked.any(axis=0)
    if not query_mask.any():
        return pa.table(dict.fromkeys(("id", "links", "label"), np.zeros(0, np.int64)))
    queries = queries.filter(query_mask)
    targets = targets.filter(target_mask)
    linked = linked[query_mask][:, target_mask]
    query_ids = queries["id"].to_numpy()
    target_ids = targets["id"].to_numpy()
    assigned_cells = pc.list_element(queries["cells"], 0).to_numpy()[:, None]
    unique_links = linked & (
        ~_compute_probe_mask(_to_matrix(targets["cells"]), assigned_cells).T
        | (query_ids[:, None] < target_ids)
    )
    return pa.table(
        {
            "id": np.concatenate((query_ids, target_ids)),
            "links": np.concatenate(
                (
                    unique_links @ targets["copies"].to_numpy(),
                    queries["copies"].to_numpy() @ unique_links,
                )
            ),
            "label": np.concatenate(
                _propagate_min_labels(linked, query_ids, target_ids)
            ),
        }
    )


def _propagate_min_labels(
    linked: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum label across the bipartite link graph until convergence."""
    sentinel = np.iinfo(np.int64).max
    while True:
        row_labels = np.minimum(
            row_labels, np.where(linked, col_labels, sentinel).min(axis=1)
        )
        new_col_labels = np.where(linked, row_labels[:, None], sentinel).min(axis=0)
        if np.array_equal(new_col_labels, col_labels):
            return row_labels, col_labels
        col_labels = new_col_labels


def _compute_probe_mask(
    query_cells: np.ndarray, target_cells: np.ndarray
) -> np.ndarray:
    """Return whether each query probes each target's assigned cell, given the nearest cells of both."""
    assigned_cells, inverse = np.unique(target_cells[:, 0], return_inverse=True)
    is_probed = np.zeros((len(query_cells), len(assigned_cells)), bool)
    query_idx, probe_idx = np.nonzero(np.isin(query_cells, assigned_cells))
    is_probed[
        query_idx, np.searchsorted(assigned_cells, query_cells[query_idx, probe_idx])
    ] = True
    return is_probed[:, inverse]


def _normalise_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise each vector, first scaling by its largest absolute component to avoid overflow when squaring."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
