"""Daily demand forecasting and discount sensitivity by product category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    date_diff,
    explode,
    greatest,
    least,
    lit,
    median,
    percentile,
    pmod,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.models.gold import or_unknown
from tillhouse.operators.stages import materialize

# Half-life of the exponential decay weights used to estimate the demand level.
HALF_LIFE_DAYS = 21


def forecast_units(items: DataFrame, start: date, horizon_days: int = 28) -> DataFrame:
    """Forecast daily units per category from ``start``, alongside actual units and a seasonal naive baseline.

    The forecast is the category's demand level times a weekday factor shared by all categories, both
    estimated from the full history before ``start``. The baseline repeats the last week of that history.
    After the initial daily aggregation, all steps operate on one row per category and day.
    """
    daily = materialize(
        items.filter("order_date IS NOT NULL")
        .groupBy(
            or_unknown("product_category"),
            date_diff("order_date", lit(start)).alias("day"),
        )
        .agg(F.sum("quantity").alias("units"))
    )
    first_days = (
        daily.filter("day < 0")
        .groupBy("product_category")
        .agg(F.min("day").alias("first_day"))
    )
    from_day = least("first_day", lit(-7))
    series = (
        first_days.select(
            "product_category",
            explode(sequence(from_day, lit(horizon_days - 1))).alias("day"),
        )
        .join(daily, ["product_category", "day"], "left")
        .withColumns({"units": zeroifnull("units"), "weekday": pmod("day", lit(7))})
    )
    history = series.filter("day < 0")
    factor = _weekday_factor(history)
    last_week = history.filter("day >= -7").selectExpr(
        "product_category", "weekday", "units AS naive_units"
    )
    return (
        series.filter("day >= 0")
        .join(last_week, ["product_category", "weekday"])
        .join(
            _estimate_category_levels(history.withColumn("factor", factor)),
            "product_category",
        )
        .select(
            "product_category",
            date_add(lit(start), col("day")).alias("forecast_date"),
            col("units").alias("actual_units"),
            "naive_units",
            greatest(col("level") * factor, lit(0.0)).alias("forecast_units"),
        )
    )


def discount_response(items: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category, using only valid sales lines."""
    sales = items.filter("quantity > 0 AND discount_pct >= 0 AND discount_pct < 100")
    discounts_vary = F.min("discount_pct") < F.max("discount_pct")
    quantities_vary = F.min("quantity") < F.max("quantity")
    return sales.groupBy(or_unknown("product_category")).agg(
        count("*").alias("line_count"),
        when(discounts_vary, regr_slope("quantity", "discount_pct")).alias("slope"),
        when(discounts_vary, regr_intercept("quantity", "discount_pct")).alias(
            "intercept"
        ),
        when(
            discounts_vary & quantities_vary, regr_r2("quantity", "discount_pct")
        ).alias("r_squared"),
    )


def _weekday_factor(history: DataFrame) -> Column:
    """Return the seasonal factor for each row's weekday.

    The factor is the weekday's median total units on days with sales, normalised so the seven factors average 1.
    """
    daily_totals = (
        history.groupBy("day", "weekday")
        .agg(F.sum("units").alias("units"))
        .filter("units > 0")
    )
    medians = dict(daily_totals.groupBy("weekday").agg(median("units")).collect())
    # Add-one smoothing keeps the factors positive, and close to 1 when sales are sparse.
    smoothed_medians = [medians.get(weekday, 0.0) + 1 for weekday in range(7)]
    return lit([units * 7 / sum(smoothed_medians) for units in smoothed_medians])[
        col("weekday")
    ]


def _estimate_category_levels(history: DataFrame) -> DataFrame:
    """Estimate each category's ``level`` as the recency-weighted median of its weekday-adjusted daily units.

    The median is robust to spikes and outages and minimises absolute error.
    """
    weight = ceil(1e12 * F.pow(lit(2.0), col("day") / HALF_LIFE_DAYS))
    level = percentile(col("units") / col("factor"), 0.5, weight)
    return history.groupBy("product_category").agg(level.alias("level"))
