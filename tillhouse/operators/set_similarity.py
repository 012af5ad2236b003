"""Set similarity join that finds a limited number of matches per set by Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.grid import PartitionGrid, compute_grid_side
from tillhouse.operators.joins import lookup_join, shuffle_lookup_join
from tillhouse.operators.ranking import with_running_totals, top_per_group
from tillhouse.operators.stages import (
    materialize,
    materialize_and_measure,
    get_shuffle_partitions,
)

# Each set's items are hashed into a bitmap, stored as one column per 64-bit word.
_BITMAP_COLUMNS = tuple(f"bits_{word}" for word in range(4))

# Sets of up to _SMALL_SET items probe with a two-item key when an item occurs in more than _POPULAR_HOLDERS sets.
_SMALL_SET, _POPULAR_HOLDERS = 24, 256
_SEARCH_KEY = ["item", "companion"]

# Target number of sets per salt bucket of a search key. Each pair of buckets gets its own join key.
# Once there are enough pairs to use all cores, the bucket count is capped and the buckets grow instead.
_SLICE_HOLDERS = 1024
_SALTED_JOIN_KEY = [*_SEARCH_KEY, "slice", "partner_slice"]

# Maximum size of a set that is sorted in one task and compared as an array. Larger sets are partitioned by item.
_LISTED_SET = 10_000

# Approximate maximum number of items per join side that a task holds in memory when comparing arrays.
_ITEMS_PER_TASK = 16_000_000


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int, partners: int
) -> DataFrame:
    """Return up to ``partners`` rows ``(owner, partner, shared, similarity)`` per set in ``members (owner, item)``.

    Each set of at least ``min_size`` items gets ``partners`` matches at or above ``threshold``, or all its matches
    if there are fewer. Overlaps and similarities are exact. Clusters of duplicate or near-duplicate sets would make
    a pairwise search quadratic, so they are matched first in linear time, not necessarily to their nearest
    neighbours. An exhaustive search then finds the nearest neighbours of each set that still has too few matches.
    """
    members = materialize(members.distinct())
    set_summaries = materialize(_summaries(members).filter(col("size") >= min_size))
    ranked = materialize(
        _rank_items_by_frequency(members, set_summaries.select("owner", "size"))
    )
    guaranteed = materialize(_find_guaranteed_matches(ranked, threshold, partners))
    keys = materialize(
        shuffle_lookup_join(
            _build_search_keys(ranked, threshold, min_size),
            set_summaries.drop("size"),
            "owner",
        )
    )
    probe_keys = lookup_join(
        keys.filter("seeks"),
        guaranteed.select("owner").distinct(),
        "owner",
        "left_anti",
    )
    candidates = materialize(
        guaranteed.unionByName(_find_prefix_candidates(probe_keys, keys, threshold))
    )
    union_size = col("size") + col("partner_size") - col("shared")
    verified = (
        _with_overlap_counts(candidates, ranked, threshold)
        .filter(col("shared") >= _required_overlap(threshold))
        .select(
            "owner",
            "partner",
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
    )
    return top_per_group(
        verified, ["owner"], [desc("similarity"), "partner"], partners, "place"
    ).drop("place")


def _summaries(members: DataFrame) -> DataFrame:
    """Compute the ``size`` and item bitmap of each owner's set."""
    hashed = members.withColumn(
        "bit", pmod(xxhash64("item"), lit(64 * len(_BITMAP_COLUMNS)))
    )
    bitmap_words = (
        expr(
            f"bit_or(if(bit div 64 = {word}, shiftleft(1L, int(bit % 64)), 0L))"
        ).alias(name)
        for word, name in enumerate(_BITMAP_COLUMNS)
    )
    return hashed.groupBy("owner").agg(F.count("*").alias("size"), *bitmap_words)


def _rank_items_by_frequency(members: DataFrame, set_sizes: DataFrame) -> DataFrame:
    """Rank each set's items by descending frequency, without sorting a large set in a single task.

    ``place`` is the item's rank, and ``head`` is a hash of the prefix ending at that item.
    """
    item_frequencies = members.groupBy("item").agg(F.count("*").alias("holders"))
    item_hash = xxhash64("item").cast("decimal(20, 0)")
    enriched = materialize(
        lookup_join(
            lookup_join(members, item_frequencies, "item"), set_sizes, "owner", "inner"
        )
    )
    order_by = [desc("holders"), "item"]
    fits_in_array = col("size") <= _LISTED_SET
    running_window = (
        Window.partitionBy("owner")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    regular_ranked = enriched.filter(fits_in_array).withColumns(
        {
            "place": row_number().over(running_window),
            "head": F.sum(item_hash).over(running_window),
        }
    )
    large_members = enriched.filter(~fits_in_array).withColumns(
        {"place": lit(1), "head": item_hash}
    )
    large_ranked = with_running_totals(
        large_members, order_by, ["place", "head"], within=["owner"]
    )
    return regular_ranked.unionByName(
        large_ranked.selectExpr(
            *enriched.columns, "running_place AS place", "running_head AS head"
        )
    )


def _find_guaranteed_matches(
    ranked: DataFrame, threshold: Fraction, partners: int
) -> DataFrame:
    """Match each set to the smallest sets that share a frequent-item prefix long enough to meet the threshold.

    Sets with fewer than ``partners`` such matches are omitted.
    """
    prefixes = ranked.filter(col("place") >= _ceil_fraction(col("size"), threshold))
    smallest = top_per_group(
        prefixes, ["head"], ["size", "owner"], partners + 1, "rank"
    )
    pairs = (
        lookup_join(
            prefixes,
            smallest.selectExpr("head", "owner AS partner", "size AS partner_size"),
            "head",
            "inner",
        )
        .filter(
            (col("owner") != col("partner"))
            & (col("place") >= _required_overlap(threshold))
        )
        .groupBy("owner", "size", "partner", "partner_size")
        .agg(
            F.max(col("place") / (col("size") + col("partner_size"))).alias("closeness")
        )
    )
    top_matches = top_per_group(
        pairs, ["owner"], [desc("closeness"), "partner"], partners, "rank"
    )
    with_counts = top_matches.withColumn(
        "found", F.count("*").over(Window.partitionBy("owner"))
    )
    return with_counts.filter(col("found") == partners).drop(
        "closeness", "rank", "found"
    )


def _build_search_keys(
    ranked: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Build each set's inverted index keys, with their frequency (``holders``) and a probe key flag (``seeks``).

    If two sets share k items, the rarest of those has rank k or later in both, so a set's most frequent items
    need not be indexed. The second rarest has rank k - 1 or later. When even a small set's rarest items are
    frequent, that second item is added to the key as ``companion``, since far fewer sets contain both.
    """
    size = col("size")
    is_frequent = col("holders") > _POPULAR_HOLDERS
    min_overlap = _required_overlap(
        threshold, greatest(_ceil_fraction(size, threshold), lit(min_size))
    )
    one_item_suffices = 2 * min_size * threshold <= 1 + threshold
    small_set_limit = 0 if one_item_suffices else _SMALL_SET
    single_keys = ranked.filter(
        (col("place") >= min_overlap)
        & (~is_frequent | (size > int(small_set_limit * threshold)))
    ).withColumns(
        {"companion": col("item"), "seeks": ~is_frequent | (size > small_set_limit)}
    )
    preceding_window = (
        Window.partitionBy("owner")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    composite_keys = (
        ranked.filter(
            (col("place") >= min_overlap - 1)
            & is_frequent
            & (size <= small_set_limit // threshold)
        )
        .withColumn("companion", collect_list("item").over(preceding_window))
        .withColumns(
            {"companion": explode("companion"), "seeks": size <= small_set_limit}
        )
    )
    keys = single_keys.unionByName(composite_keys).drop("holders", "head")
    shared_keys = (
        keys.groupBy(*_SEARCH_KEY)
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return lookup_join(keys, shared_keys, _SEARCH_KEY, "inner")


def _find_prefix_candidates(
    probe_keys: DataFrame, index_keys: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all pairs that share a search key and may meet the threshold.

    Each bit that differs between two bitmaps implies an item present in only one of the sets. This bound
    prunes most pairs inside the join.
    """
    partner_keys = _salt_and_replicate(index_keys, "partner_slice", "slice").selectExpr(
        *_SALTED_JOIN_KEY,
        "owner AS partner",
        *(f"{name} AS partner_{name}" for name in ("size", "place", *_BITMAP_COLUMNS)),
    )
    hamming_distance = sum(
        bit_count(col(word).bitwiseXOR(col(f"partner_{word}")))
        for word in _BITMAP_COLUMNS
    )
    min_overlap = _required_overlap(threshold)
    return (
        _salt_and_replicate(probe_keys, "slice", "partner_slice")
        .join(partner_keys.hint("merge"), _SALTED_JOIN_KEY)
        .filter(least("place", "partner_place") >= min_overlap)
        .filter(col("size") + col("partner_size") - hamming_distance >= 2 * min_overlap)
        .filter(col("owner") != col("partner"))
        .select("owner", "size", "partner", "partner_size")
        .distinct()
    )


def _with_overlap_counts(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add the exact intersection size of each candidate pair as ``shared``.

    Large sets saturate their bitmaps and so have hundreds of candidates each. The pairs are therefore
    grid-partitioned, which shuffles each set a few times instead of once per candidate.
    """
    fits_in_array = greatest("size", "partner_size") <= _LISTED_SET
    pairs = candidates.filter(fits_in_array)
    candidate_owners = pairs.selectExpr(
        "explode(array(owner, partner)) AS owner"
    ).distinct()
    item_arrays = (
        members.filter(col("size") <= _LISTED_SET)
        .groupBy("owner")
        .agg(collect_list("item").alias("items"))
    )
    item_arrays, metrics = materialize_and_measure(
        item_arrays.join(candidate_owners.hint("shuffle_hash"), "owner"),
        items=zeroifnull(F.sum(F.size("items"))),
    )
    grid = PartitionGrid(
        compute_grid_side(members.sparkSession, metrics["items"] / _ITEMS_PER_TASK),
        ("owner",),
        ("partner",),
    )
    with_arrays = grid.join_right(
        grid.join_left(grid.place(pairs), item_arrays),
        item_arrays.toDF("partner", "partner_items"),
    )
    array_overlaps = with_arrays.select(
        *candidates.columns,
        F.size(array_intersect("items", "partner_items")).alias("shared"),
    )

    large_members = members.filter(col("size") >= int(_LISTED_SET * threshold)).select(
        "owner", "item"
    )
    large_overlaps = (
        candidates.filter(~fits_in_array)
        .join(large_members.hint("merge"), "owner")
        .join(
            large_members.toDF("partner", "item").hint("merge"),
            ["partner", "item"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
    )
    return array_overlaps.unionByName(large_overlaps)


def _salt_and_replicate(keys: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
    """Salt rows by owner in ``salt_col``, replicate them per salt value in ``replica_col``, and repartition."""
    num_buckets = least(
        ceil(col("holders") / _SLICE_HOLDERS), lit(compute_grid_side(keys.sparkSession))
    )
    salted = keys.withColumn(salt_col, pmod(xxhash64("owner"), num_buckets))
    return salted.withColumn(
        replica_col, explode(sequence(lit(0), num_buckets - 1))
    ).repartition(get_shuffle_partitions(keys), *_SALTED_JOIN_KEY)


def _required_overlap(
    threshold: Fraction, partner_size: Column | None = None
) -> Column:
    """Return the minimum overlap for sets of ``size`` and ``partner_size`` to meet the threshold."""
    partner_size = col("partner_size") if partner_size is None else partner_size
    return _ceil_fraction(col("size") + partner_size, threshold / (1 + threshold))


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    return call_function(
        "div",
        count * fraction.numerator + fraction.denominator - 1,
        lit(fraction.denominator),
    )
