"""Score streamed orders for amount anomalies and bursts against incrementally updated profiles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import window_start
from tillhouse.functions.scalars import finite_or_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import cached
from tillhouse.sources.tables import AppendOnlyTable, DatePartitioning
from tillhouse.streaming.jobs import StreamJob, deduplicate_stream
from tillhouse.streaming.messages import parse_valid_messages
from tillhouse.streaming.totals import RunningSums

BURST_WINDOW = timedelta(minutes=10)

# Orders with a z-score at or above this threshold are flagged as suspicious.
ALERT_SCORE_THRESHOLD = 4.0

# Customer and product profiles use the shop-wide profile as a prior, weighted as this many orders.
PRIOR_ORDERS = 3

# Lower bounds on the standard deviation of log amounts and on the expected orders per window, so that new
# or low-variance customers are not flagged for small changes.
MIN_STDDEV = 0.25
MIN_EXPECTED_WINDOW_ORDERS = 0.05

_ORDER_COLUMNS = ("order_id", "customer_id", "product_id", "amount")
_ORDER_SCHEMA = "order_id string, customer_id string, product_id string, amount double, arrived_at timestamp"
_SCORE_SCHEMA = (
    f"{_ORDER_SCHEMA}, customer_amount_z double, product_amount_z double, slot_orders bigint, burst_z double, "
    "score double, reason string, is_suspicious boolean"
)

# Profile sums use decimals so that the totals do not depend on batch boundaries.
_SUM_COLUMNS = ("arrivals", "orders", "log_sum", "log_squares")
_SUM_TYPE = "decimal(38,9)"
_PROFILE_KEYS = ["kind", "id"]
_DAILY_PARTITIONING = DatePartitioning("day", "to_date(slot)")


class SuspiciousOrders(StreamJob):
    """Scores each order ID once, using its first message.

    A profile holds the count, sum and sum of squares of the log amounts for a customer, a product or the
    whole shop. These sums allow partial aggregation before the shuffle, which avoids skew from high-volume
    customers. An amount is anomalous if it is far above both the customer and product baselines, computed from
    ``history`` and the hours before the order's own. A burst is a ten-minute window in which the customer's
    running order count far exceeds the count expected from their share of shop traffic.

    A score uses only data published before the order. If messages arrive in publish order, scores are
    therefore independent of batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame) -> None:
        super().__init__(spark, folder)
        self._scores = AppendOnlyTable(spark, f"{folder}/scores", _SCORE_SCHEMA)
        key_columns = ["kind string", "id string"]
        sum_columns = [f"{name} {_SUM_TYPE}" for name in _SUM_COLUMNS]
        self._profiles = RunningSums(
            spark, f"{folder}/profiles", key_columns, sum_columns
        )
        self._slots = RunningSums(
            spark,
            f"{folder}/slots",
            [*key_columns, "slot timestamp"],
            sum_columns,
            _DAILY_PARTITIONING,
        )
        self._profiles.seed(
            _compute_profile_deltas(history.select(*_ORDER_COLUMNS).distinct())
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        message = struct(
            col("publish_time").alias("arrived_at"), "message_id", *_ORDER_COLUMNS
        )
        first_messages = deduplicate_stream(
            parse_valid_messages(messages), ["order_id"], F.min(message).alias("first")
        )
        return first_messages.select("first.*")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Write scores before updating the profiles so that a replayed batch is never scored against its own data.
        windowed = batch.withColumn("slot", window_start("arrived_at", BURST_WINDOW))
        with cached(windowed) as orders, cached(
            self._slots.summed(_compute_profile_deltas(orders))
        ) as deltas:
            with cached(self._profiles_by_slot(deltas)) as profiles:
                self._scores.append(
                    _score_orders(_with_profiles(_with_window_ranks(orders), profiles)),
                    batch_id,
                )
            self._slots.upsert(deltas, batch_id)
            self._profiles.upsert(deltas, batch_id)

    def result(self) -> DataFrame:
        return self._scores.read()

    def _profiles_by_slot(self, deltas: DataFrame) -> DataFrame:
        """Return the start-of-hour profile and prior arrival count for each profile key and window in the batch.

        Only profiles present in the batch are merged. A profile as of a given hour is its stored total, minus the
        stored windows from that hour onward, plus the batch's windows before that hour.
        """
        batch_keys = deltas.select(*_PROFILE_KEYS).distinct()
        stored_sums = self._slots.read_matching(
            batch_keys, _DAILY_PARTITIONING.partitions_of(deltas)
        )
        window_sums = deltas.withColumn("is_new", lit(True)).unionByName(
            stored_sums.withColumn("is_new", lit(False))
        )
        profile_window = Window.partitionBy(*_PROFILE_KEYS)
        prior_hours_window = profile_window.orderBy(
            floor(unix_seconds("slot") / 3600)
        ).rangeBetween(Window.unboundedPreceding, -1)

        def compute_adjustment(name: str) -> Column:
            recent_stored_sum = F.sum(when(~col("is_new"), col(name))).over(
                profile_window
            )
            return (
                _cast_sum_operand(F.sum(name).over(prior_hours_window))
                - _cast_sum_operand(recent_stored_sum)
            ).alias(name)

        prior_arrivals = F.sum(when(~col("is_new"), col("arrivals"))).over(
            Window.partitionBy(*_PROFILE_KEYS, "slot")
        )
        adjustments = window_sums.select(
            *_PROFILE_KEYS,
            "slot",
            "is_new",
            struct(*map(compute_adjustment, _SUM_COLUMNS)).alias("change"),
            prior_arrivals.alias("arrived"),
        )
        adjusted_sums = (
            (_cast_sum_operand(col(name)) + col("change")[name])
            .cast("double")
            .alias(name)
            for name in _SUM_COLUMNS
        )
        profile = struct(
            *adjusted_sums, zeroifnull("arrived").cast("long").alias("arrived")
        )
        joined = adjustments.filter("is_new").join(
            self._profiles.read_matching(batch_keys), _PROFILE_KEYS, "left"
        )
        return joined.select(*_PROFILE_KEYS, "slot", profile.alias("profile"))


def _compute_profile_deltas(orders: DataFrame) -> DataFrame:
    """Compute each order's contribution to the customer, product and shop-wide profiles."""
    log_amount = ln(expr(finite_or_null("amount")))
    terms = (
        lit(1),
        log_amount.isNotNull().cast("int"),
        zeroifnull(log_amount),
        zeroifnull(log_amount**2),
    )
    return orders.withColumns(
        {name: term.cast(_SUM_TYPE) for name, term in zip(_SUM_COLUMNS, terms)}
    ).selectExpr(
        "*",
        "stack(3, 'customer', customer_id, 'product', product_id, 'shop', '') AS (kind, id)",
    )


def _cast_sum_operand(total: Column) -> Column:
    """Replace null with zero and reduce precision by two digits so Spark can add three sums without rounding."""
    return zeroifnull(total).cast("decimal(36,9)")


def _with_profiles(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    for kind in ("customer", "product"):
        profile_lookup = profiles.filter(col("kind") == kind).selectExpr(
            f"id AS {kind}_id", "slot", f"profile AS {kind}"
        )
        orders = lookup_join(orders, profile_lookup, [f"{kind}_id", "slot"])
    return lookup_join(
        orders,
        profiles.filter("kind = 'shop'").selectExpr("slot", "profile AS shop"),
        "slot",
    )


def _with_window_ranks(orders: DataFrame) -> DataFrame:
    """Rank the batch's orders by arrival within each burst window, both per customer and shop-wide.

    Orders are sorted only within one-second buckets, then offset by the cumulative count of earlier buckets.
    """
    bucketed = ranked = orders.withColumn("second", unix_seconds("arrived_at"))
    for rank_column, keys in {
        "own_place": ["customer_id", "slot"],
        "shop_place": ["slot"],
    }.items():
        prior_count = F.sum("count").over(
            Window.partitionBy(*keys).orderBy("second")
        ) - col("count")
        offsets = (
            bucketed.groupBy(*keys, "second")
            .count()
            .select(*keys, "second", prior_count.alias(rank_column))
        )
        rank_in_bucket = row_number().over(
            Window.partitionBy(*keys, "second").orderBy("arrived_at", "message_id")
        )
        ranked = lookup_join(ranked, offsets, [*keys, "second"]).withColumn(
            rank_column, col(rank_column) + rank_in_bucket
        )
    return ranked


def _score_orders(orders: DataFrame) -> DataFrame:
    amount_z = least("customer_amount_z", "product_amount_z")
    reason = (
        when(col("amount") <= 0, "nonpositive_amount")
        .when(amount_z >= ALERT_SCORE_THRESHOLD, "unusual_amount")
        .when(col("burst_z") >= ALERT_SCORE_THRESHOLD, "burst")
    )
    running_counts = (
        "customer.arrived + own_place AS slot_orders",
        "shop.arrived + shop_place AS shop_slot_orders",
    )
    scores = orders.selectExpr("*", *running_counts).select(
        *_ORDER_COLUMNS,
        "arrived_at",
        _compute_amount_zscore("customer").alias("customer_amount_z"),
        _compute_amount_zscore("product").alias("product_amount_z"),
        "slot_orders",
        _compute_burst_zscore().alias("burst_z"),
    )
    alert_columns = {
        "score": greatest(amount_z, "burst_z"),
        "reason": reason,
        "is_suspicious": reason.isNotNull(),
    }
    return scores.withColumns(alert_columns)


def _compute_amount_zscore(profile_column: str) -> Column:
    """Compute the z-score of the log amount against the profile, or null if there is no baseline."""

    def smoothed_mean(moment: str) -> Column:
        prior = try_divide(f"shop.{moment}", "shop.orders") * PRIOR_ORDERS
        return (col(f"{profile_column}.{moment}") + prior) / (
            col(f"{profile_column}.orders") + PRIOR_ORDERS
        )

    variance = greatest(
        smoothed_mean("log_squares") - F.pow(smoothed_mean("log_sum"), 2),
        lit(MIN_STDDEV**2),
    )
    return (ln("amount") - smoothed_mean("log_sum")) / sqrt(variance)


def _compute_burst_zscore() -> Column:
    """Compute the Poisson deviance z-score of the customer's other orders in the window; 0 unless above expected."""
    traffic_ratio = col("customer.orders") / greatest(
        col("shop.orders") - col("customer.orders"), lit(1)
    )
    expected = greatest(
        traffic_ratio * (col("shop_slot_orders") - col("slot_orders")),
        lit(MIN_EXPECTED_WINDOW_ORDERS),
    )
    observed = col("slot_orders") - 1
    deviance = 2 * (observed * ln(observed / expected) - observed + expected)
    return when(observed > expected, sqrt(F.abs(deviance))).otherwise(0.0)
