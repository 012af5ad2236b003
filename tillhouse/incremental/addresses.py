"""SCD Type 2 customer address history, built from the profile versions that staging drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc_nulls_last,
    greatest,
    isnotnull,
    to_date,
    when,
)

from tillhouse.models import silver
from tillhouse.operators.history import build_scd2_versions
from tillhouse.operators.ranking import first_per_key

# Sort order of a customer's profile versions, nulls first. Later versions supersede earlier ones.
_VERSION_ORDER = ("registered_at", "run_date", "has_email")


def address_history(profiles_df: DataFrame) -> DataFrame:
    """Build the SCD2 history of each customer's cleaned city and country from bronze profiles with a ``run_date``.

    Profiles are ordered as in the customer upsert: by registration time, then by run date, which is null for the
    initial load. Profiles without an email are included. A profile is valid from its registration date, or from the
    start of history (null ``valid_from``) if it has none. A profile resent with an unchanged registration time is
    valid from its run date. If several start on the same day, the latest is kept.
    """
    enriched_df = profiles_df.withColumns(
        {"day": to_date("registered_at"), "has_email": isnotnull("email")}
    )
    daily_df = silver.stg_customers(
        enriched_df.fillna({"email": ""}), per=["day", "run_date", "has_email"]
    )
    version_window = Window.partitionBy("customer_id").orderBy(*_VERSION_ORDER)
    is_resent = (
        dense_rank().over(
            Window.partitionBy("customer_id", "registered_at").orderBy("run_date")
        )
        > 1
    )
    start = when(is_resent, greatest("day", "run_date")).otherwise(col("day"))
    # A resend arriving after a newer registration never takes effect, so cap its start date at the newer version's.
    capped_start = F.min("start").over(
        version_window.orderBy(*map(desc_nulls_last, _VERSION_ORDER))
    )
    dated_df = daily_df.withColumn("start", start).withColumn(
        "valid_from", when(isnotnull("start"), capped_start)
    )
    deduped_df = first_per_key(
        dated_df,
        ["customer_id", "valid_from"],
        list(map(desc_nulls_last, _VERSION_ORDER)),
    )
    return build_scd2_versions(deduped_df, "customer_id", ["city", "country"])
