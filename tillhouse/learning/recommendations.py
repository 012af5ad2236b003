"""Product recommendations based on association rules and popularity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    try_divide,
)

from tillhouse.operators.baskets import Baskets, frequent_pairs
from tillhouse.operators.joins import shuffle_lookup_join
from tillhouse.operators.ranking import with_running_totals, top_per_group
from tillhouse.operators.stages import (
    materialize,
    materialize_and_measure,
    get_shuffle_partitions,
)

_RANKS_PER_ROW = 1000


def recommend(
    order_lines: DataFrame,
    cutoff: date,
    top_k: int = 10,
    min_baskets: int = 3,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Recommend the ``top_k`` products each buyer has not purchased, using order lines before ``cutoff``.

    A product's score is its share of all buyers plus its rule confidence averaged over the buyer's purchased
    products. Products with no matching rule are scored on popularity alone, so for a buyer of n products
    only the n + ``top_k`` most popular need to be added as candidates. This gives the exact top-k over all
    products at a cost proportional to the number of purchases.

    An association rule a -> b is used if at least ``min_baskets`` baskets contain both products and its
    confidence is at least ``min_confidence``. Weaker rules are mostly noise. Pass 1 and 0 to keep every rule.
    """
    purchases = order_lines.filter(
        (col("order_date") < cutoff) & col("product_id").isNotNull()
    )
    purchases = materialize(purchases.select("order_id", "user_id", "product_id"))
    user_products = materialize(purchases.select("user_id", "product_id").distinct())
    products_per_user = user_products.groupBy("user_id").agg(count("*").alias("owned"))
    users, metrics = materialize_and_measure(products_per_user, count=count("*"))
    popularity = materialize(_popularity(user_products, metrics["count"]))

    popular_candidates = shuffle_lookup_join(
        _candidate_ranks(users, top_k), popularity, "popular_rank", "inner"
    )
    baskets = Baskets.of(purchases, "order_id", "product_id")
    rules = shuffle_lookup_join(
        _mine_association_rules(baskets, min_baskets, min_confidence),
        popularity,
        "product_id",
    )
    antecedents = shuffle_lookup_join(
        user_products, users, "user_id"
    ).withColumnRenamed("product_id", "source")
    rule_candidates = shuffle_lookup_join(antecedents, rules, "source", "inner")
    scored = (
        popular_candidates.selectExpr("user_id", "product_id", "share", "0D AS pull")
        .union(
            rule_candidates.selectExpr(
                "user_id", "product_id", "share", "confidence / owned"
            )
        )
        .groupBy("user_id", "product_id")
        .agg(F.round(F.max("share") + F.sum("pull"), 12).alias("score"))
        .join(
            user_products.hint("shuffle_hash"), ["user_id", "product_id"], "left_anti"
        )
    )
    recommendations = top_per_group(
        scored, ["user_id"], [desc("score"), "product_id"], top_k, "rec_rank"
    )
    return recommendations.select("user_id", "rec_rank", "product_id", "score")


def _candidate_ranks(users: DataFrame, top_k: int) -> DataFrame:
    """Generate each buyer's candidate ``popular_rank`` values, splitting long ranges across tasks to limit skew."""
    max_rank = col("owned") + top_k
    chunks = users.withColumn(
        "start", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    )
    ranks = sequence("start", least(col("start") + _RANKS_PER_ROW - 1, max_rank))
    return chunks.repartition(get_shuffle_partitions(users)).select(
        "user_id", explode(ranks).alias("popular_rank")
    )


def _popularity(user_products: DataFrame, user_count: int) -> DataFrame:
    """Compute each product's ``share`` of all buyers and its ``popular_rank`` by descending share."""
    shares = user_products.groupBy("product_id").agg(
        try_divide(count("*"), lit(user_count)).alias("share")
    )
    ranked = with_running_totals(
        shares.withColumn("one", lit(1)), [desc("share"), "product_id"], ["one"]
    )
    return ranked.selectExpr("product_id", "share", "running_one AS popular_rank")


def _mine_association_rules(
    baskets: Baskets, min_baskets: int, min_confidence: float
) -> DataFrame:
    """Return rules with their ``confidence``: the share of baskets with ``source`` that also contain ``product_id``."""
    directed_pairs = frequent_pairs(baskets, min_baskets).selectExpr(
        "stack(2, a, b, b, a) AS (source, product_id)", "baskets AS together"
    )
    return (
        shuffle_lookup_join(
            directed_pairs, baskets.item_counts().toDF("source", "baskets"), "source"
        )
        .selectExpr("source", "product_id", "together / baskets AS confidence")
        .filter(col("confidence") >= min_confidence)
    )
