"""Identity resolution: find accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    lit,
    lower,
    regexp_replace,
    when,
)

from tillhouse.operators.edit_distance import find_similar_pairs
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import materialize


def fuzzy_matches(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find all account pairs with the same birth date and city and a name edit distance of at most ``max_edits``."""
    eligible = customers.filter(
        "date_of_birth IS NOT NULL AND first_name <> '' AND last_name <> '' AND city <> ''"
    )
    normalized = eligible.withColumn("name", lower("full_name"))
    pairs = find_similar_pairs(
        normalized, "customer_id", "name", ["date_of_birth", "city"], max_edits
    )
    return pairs.toDF("customer_a", "customer_b", "name_distance")


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts into connected components linked by a shared email or normalized phone number.

    The cluster id is its minimum customer id. Accounts sharing a value are linked to their minimum id
    rather than pairwise, so a phone number shared by thousands adds thousands of edges, not millions.
    """
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    contact_keys = array(
        when(col("email") != "", concat(lit("email:"), "email")),
        when(phone_digits.rlike("[1-9]"), concat(lit("phone:"), phone_digits)),
    )
    accounts = materialize(
        customers.select("customer_id", array_compact(contact_keys).alias("contacts"))
    )
    contacts = accounts.selectExpr(
        "customer_id AS high", "explode(contacts) AS contact"
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("high").alias("low"), count("*").alias("n"))
        .filter("n > 1")
    )
    components = connected_components(
        lookup_join(contacts, shared_contacts, "contact", "inner")
        .filter("high > low")
        .select("high", "low")
    )
    clustered = accounts.join(
        components, col("customer_id") == col("node"), "left"
    ).selectExpr("customer_id", "coalesce(root, customer_id) AS cluster_id")
    non_root_counts = components.groupBy(col("root").alias("cluster_id")).agg(
        count("*").alias("followers")
    )
    return lookup_join(clustered, non_root_counts, "cluster_id").selectExpr(
        "customer_id", "cluster_id", "1 + coalesce(followers, 0) AS cluster_size"
    )
