"""Find connected components within groups under a pairwise predicate, without materializing all pairs.

Each group is hash-partitioned into cells of bounded size, and a task compares two members of a cell only if
they are not already in the same component. A few pivots from each large group are replicated to all its cells
to connect them, so a group of near-duplicates costs one comparison per member. Members not connected through
the pivots then probe all other cells, which makes the result exact. Only these members cost work proportional
to the group size, so large, sparsely connected groups can be delegated to a caller-supplied linker instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import concat_ranges, row_sums, run_starts
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import materialize_and_measure

# Takes a table of items and returns a predicate that maps two arrays of row indices to a mask of linked pairs.
PairPredicateFactory = Callable[
    [pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Takes the members of large, sparsely connected groups (``id``, with one representative id per group as
# ``label``) and returns their edges.
LargeGroupLinker = Callable[[DataFrame], DataFrame]

_NUM_PIVOTS = 8

# A group goes to the LargeGroupLinker, if any, when the members outside its largest component need more than
# this many cell-sized probe batches.
_MAX_PROBE_BATCHES = 4

# Cells with mostly the same members share a partition key (``route``), so duplicate items compress well in the
# shuffle. The key of a full cell is salted with this many values to avoid task skew.
_NUM_LANES = 14

# Broadcast the member ids of multi-cell groups up to this count, so only their items are shuffled a second time.
_BROADCAST_IDS = 2_000_000


def link_within_groups(
    members: DataFrame,
    items: DataFrame,
    predicate_factory: PairPredicateFactory,
    link_crowds: LargeGroupLinker | None = None,
) -> DataFrame:
    """Return ``(high, low)`` edges with the same connected components as all linked pairs within groups.

    ``members`` has ``group``, ``id`` and ``share``, the fraction of a cell's capacity that the member uses.
    ``items`` has one row per ``id``, with the columns that the predicate reads. If given, ``link_crowds`` computes
    the edges of large, sparsely connected groups, which keeps the work here linear in the number of members.
    """
    group_stats = members.groupBy("group").agg(
        count("*").alias("size"),
        ceil(F.sum("share")).alias("cells"),
        F.min("id").alias("first_id"),
    )
    assignments = (
        lookup_join(members, group_stats.filter("size > 1"), "group", "inner")
        .withColumn(
            "home", floor(pmod(F.hash("id"), lit(2**30)) / 2**30 * col("cells"))
        )
        .withColumn("pivot", pmod(xxhash64("id", "group"), "size") < _NUM_PIVOTS)
        .withColumn(
            "seat",
            explode(when(col("pivot"), _index_range("cells")).otherwise(array("home"))),
        )
        .selectExpr(
            f"xxhash64(first_id, seat, pmod(group, least(size div {_NUM_LANES} + 1, {_NUM_LANES}))) AS route",
            "xxhash64(group, seat) AS cell",
            "id",
            "id AS label",
            "true AS guest",
            "true AS host",
            "pivot",
            "if(cells > 1 AND seat = home, struct(group, cells, home, share), NULL) AS split",
        )
    )
    labelled, member_counts = materialize_and_measure(
        _label_cells(assignments, items, predicate_factory)
        .filter("id <> label OR split IS NOT NULL")
        .select("id", "label", "split"),
        split=count("split"),
    )
    links = labelled.select("id", "label")
    if not member_counts["split"]:
        return as_edges(links)
    multi_cell_members = labelled.filter("split IS NOT NULL").select(
        "id", "label", "split.*"
    )
    if member_counts["split"] <= _BROADCAST_IDS:
        items = items.join(
            broadcast(multi_cell_members.select("id")), "id", "left_semi"
        )
    is_large_group = col("parties") > _MAX_PROBE_BATCHES if link_crowds else lit(False)
    unresolved_groups, group_counts = materialize_and_measure(
        _find_unresolved_groups(multi_cell_members),
        crowds=count_if(is_large_group),
        others=count_if(~is_large_group),
    )
    unresolved_members = lookup_join(
        multi_cell_members, unresolved_groups, "group", "inner"
    )
    if group_counts["others"]:
        links = links.union(
            _label_cells(
                _assign_probes_to_cells(unresolved_members.filter(~is_large_group)),
                items,
                predicate_factory,
            ).select("id", "label")
        )
    if group_counts["crowds"]:
        links = links.union(
            link_crowds(
                unresolved_members.filter(is_large_group).selectExpr(
                    "id", "core AS label"
                )
            )
        )
    return as_edges(links)


def as_edges(labelled: DataFrame) -> DataFrame:
    """Return the distinct ``(high, low)`` edges between each ``id`` and its ``label``, excluding self-loops."""
    return (
        labelled.filter("id <> label")
        .selectExpr("greatest(id, label) AS high", "least(id, label) AS low")
        .distinct()
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups that still have multiple components.

    ``core`` is the label of the largest component, and ``parties`` is the number of probe batches for the rest.
    """
    components = members.groupBy("group", "label").agg(F.sum("share").alias("share"))
    return (
        components.groupBy("group")
        .agg(
            expr("max(struct(share, label)) AS core"),
            F.sum("share").alias("total"),
            count("*").alias("labels"),
        )
        .filter("labels > 1")
        .selectExpr(
            "group", "core.label AS core", "ceil(total - core.share) AS parties"
        )
    )


def _assign_probes_to_cells(members: DataFrame) -> DataFrame:
    """Assign members outside their group's largest component to probe each of its other cells, in batches."""
    build_rows = members.select(
        "*", col("home").alias("seat"), explode(_index_range("parties")).alias("party")
    )
    probe_rows = (
        members.filter("label <> core")
        .withColumn("seat", explode(_index_range("cells")))
        .withColumn("party", pmod(xxhash64("id"), "parties"))
        .filter("seat <> home")
    )
    return build_rows.unionByName(probe_rows).selectExpr(
        "xxhash64(group, seat, party) AS route",
        "xxhash64(group, seat, party) AS cell",
        "id",
        "label",
        "seat <> home AS guest",
        "seat = home AS host",
        "false AS pivot",
    )


def _label_cells(
    assignments: DataFrame, items: DataFrame, predicate_factory: PairPredicateFactory
) -> DataFrame:
    """Label the components in each cell by comparing its probe rows (``guest``) with its build rows (``host``).

    Connected rows share one label, which is a pivot's id if the component contains a pivot.
    """
    columns = assignments.columns

    def label_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_cell(batches):
            labels = table["id"].take(
                _find_component_roots(table, predicate_factory(table))
            )
            yield from table.drop_columns("label").append_column(
                "label", labels
            ).select(columns).to_batches()

    assigned_items = lookup_join(assignments, items, "id", "inner").repartition("route")
    return assigned_items.sortWithinPartitions(
        "cell", "host", desc("pivot"), "id"
    ).mapInArrow(label_partition, assignments.schema)


def _find_component_roots(
    assignments: pa.Table, is_linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest row index in each row's component. Each step processes one probe row from every cell."""
    cells, labels, is_probe, is_build = (
        assignments[name].to_numpy() for name in ("cell", "label", "guest", "host")
    )
    cell_offsets = np.append(np.flatnonzero(run_starts(cells)), len(cells))
    probe_counts = row_sums(is_probe, cell_offsets)
    build_starts = cell_offsets[1:] - row_sums(is_build, cell_offsets)
    order = np.lexsort((labels, cells))
    is_component_start = run_starts(labels[order], cell_offsets)
    roots = np.empty(len(cells), np.int64)
    roots[order] = order[is_component_start][np.cumsum(is_component_start) - 1]
    for step in range(probe_counts.max()):
        active_cells = np.flatnonzero(probe_counts > step)
        starts = np.maximum(
            cell_offsets[active_cells] + step + 1, build_starts[active_cells]
        )
        counts = cell_offsets[active_cells + 1] - starts
        left = np.repeat(cell_offsets[active_cells] + step, counts)
        right = concat_ranges(starts, counts)
        candidate_pairs = np.flatnonzero(roots[left] != roots[right])
        if len(candidate_pairs):
            linked_pairs = candidate_pairs[
                is_linked(left[candidate_pairs], right[candidate_pairs])
            ]
            merged_roots = np.arange(len(cells))
            np.minimum.at(
                merged_roots, roots[left[linked_pairs]], roots[right[linked_pairs]]
            )
            merged_roots[roots[right[linked_pairs]]] = merged_roots[
                roots[left[linked_pairs]]
            ]
            roots = merged_roots[roots]
    return roots


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by cell so that no cell spans two output tables."""
    buffered_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered_batches, batch])
        cells = table["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        if last_cell_start:
            yield table[:last_cell_start]
        buffered_batches = table[last_cell_start:].to_batches()
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _index_range(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)
