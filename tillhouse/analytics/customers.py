"""Customer lifetime value, retention and order frequency."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    date_diff,
    explode,
    expr,
    lag,
    lit,
    median,
    months_between,
    when,
)

from tillhouse.functions import money
from tillhouse.functions.dates import month_start
from tillhouse.models.gold import FAILED_STATUSES, or_unknown
from tillhouse.operators.ranking import exact_quantiles
from tillhouse.operators.set_similarity import find_similar_sets
from tillhouse.operators.stages import materialize

SCORE_LEVELS = 5

# SQL expression for each score's measure. Recency is negated so that higher is always better.
_RFM_MEASURES = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def lifetime_value(items: DataFrame) -> DataFrame:
    """Compute each customer's total spend, cancelled or returned spend, and favourite category.

    Customer and customer-category grains are aggregated in one pass: the null-category row holds the customer's totals.
    """
    amount = col("discounted_line_total")
    purchases = items.select(
        "user_id",
        "order_id",
        or_unknown("product_category"),
        amount.alias("amount"),
        when(col("status").isin(*FAILED_STATUSES), amount).alias("failed_amount"),
    )
    stacked = purchases.selectExpr(
        "user_id",
        "amount",
        "failed_amount",
        "stack(2, NULL, order_id, product_category, NULL) AS (category, order_id)",
    )
    spend = stacked.groupBy("user_id", "category").agg(
        count_distinct("order_id").alias("orders"),
        money.total_or_zero("amount").alias("spend"),
        money.total_or_zero("failed_amount").alias("failed"),
    )
    return (
        spend.groupBy("user_id")
        .agg(
            F.max("orders").alias("order_count"),
            expr("max(spend) FILTER (WHERE category IS NULL) AS net_spend"),
            expr("max(failed) FILTER (WHERE category IS NULL) AS failed_spend"),
            expr(
                "min_by(category, (0 - spend, category)) FILTER (WHERE category IS NOT NULL) AS favourite"
            ),
        )
        .withColumn("avg_order_value", col("net_spend") / col("order_count"))
        .selectExpr("* EXCEPT (favourite)", "favourite AS favourite_category")
    )


def rfm_measures(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days since last order, order count and spend, up to and including ``as_of``."""
    return (
        lines.filter(col("order_date") <= as_of)
        .groupBy("user_id")
        .agg(
            date_diff(lit(as_of), F.max("order_date"))
            .cast("long")
            .alias("recency_days"),
            count_distinct("order_id").alias("frequency"),
            money.total_or_zero("discounted_line_total").alias("monetary"),
        )
    )


def rfm_scores(measures: DataFrame) -> DataFrame:
    """Add a score from 1 to 5 per RFM measure: 1 plus the number of full quintiles of customers ranked strictly lower.

    This equals the number of quintile boundaries a value exceeds, so twelve exact boundaries replace
    three global rankings, and ties get the same score.
    """
    measures = materialize(measures)
    stack_args = ", ".join(
        f"'{score}', double({measure})" for score, measure in _RFM_MEASURES.items()
    )
    unpivoted = measures.selectExpr(
        f"stack({len(_RFM_MEASURES)}, {stack_args}) AS (score, value)"
    )
    levels = {
        f"boundary_{step}": Fraction(step, SCORE_LEVELS)
        for step in range(1, SCORE_LEVELS)
    }
    boundaries = {
        score: values
        for score, *values in exact_quantiles(
            unpivoted, "value", ["score"], levels
        ).collect()
    }

    def compute_score(score: str) -> Column:
        exceeded = (
            (expr(_RFM_MEASURES[score]) > boundary).cast("long")
            for boundary in boundaries.get(score, ())
        )
        return sum(exceeded, start=lit(1).cast("long"))

    return measures.withColumns(
        {score: compute_score(score) for score in _RFM_MEASURES}
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    dated_orders = orders.filter("order_date IS NOT NULL")
    active_months = dated_orders.groupBy("user_id").agg(
        collect_set(month_start()).alias("months")
    )
    activity = active_months.select(
        array_min("months").alias("cohort_month"), explode("months").alias("month")
    )
    month_offset = (
        months_between("month", "cohort_month").cast("long").alias("month_offset")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity.groupBy("cohort_month", month_offset)
        .agg(count("*").alias("active_customers"))
        .select(
            "cohort_month",
            "month_offset",
            cohort_size.alias("cohort_size"),
            "active_customers",
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def order_gaps(orders: DataFrame, as_of: date) -> DataFrame:
    """Summarize gaps between repeat customers' orders, flagging those inactive for over twice their median gap.

    Orders are deduplicated by customer and date first, so even high-volume customers have at most one row per day.
    """
    order_dates = (
        orders.filter("order_date IS NOT NULL")
        .select("user_id", "order_date")
        .distinct()
    )
    previous_date = lag("order_date").over(
        Window.partitionBy("user_id").orderBy("order_date")
    )
    return (
        order_dates.withColumn("gap", date_diff("order_date", previous_date))
        .groupBy("user_id")
        .agg(
            count("*").alias("order_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").cast("long").alias("longest_gap_days"),
            date_diff(lit(as_of), F.max("order_date"))
            .cast("long")
            .alias("days_since_last"),
        )
        .filter("order_days >= 2")
        .withColumn("overdue", col("days_since_last") > 2 * col("median_gap_days"))
    )


def lookalikes(
    lines: DataFrame,
    min_similarity: Fraction = Fraction(2, 5),
    min_products: int = 5,
    top_k: int = 5,
) -> DataFrame:
    """Find up to ``top_k`` lookalikes per customer with a product set similarity of at least ``min_similarity``."""
    purchases = lines.filter("product_id IS NOT NULL").selectExpr(
        "user_id AS owner", "product_id AS item"
    )
    matches = find_similar_sets(purchases, min_similarity, min_products, top_k)
    return matches.toDF("user_id", "lookalike_id", "shared_products", "similarity")
