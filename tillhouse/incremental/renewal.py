"""Incremental refresh of gold tables after a merge. Results match a full rebuild, but only changes are shuffled.

In this module, ``previous`` is a table's state before the merge, and the silver models reflect the state after it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    greatest,
    least,
    nvl2,
    zeroifnull,
)

from tillhouse.models import gold
from tillhouse.operators.id_sets import IdSet
from tillhouse.operators.stages import broadcast_if_small


@dataclass(frozen=True)
class MergedOrders:
    """The orders upserted by a merge and the existing rows they replaced."""

    ids: IdSet
    orders: DataFrame
    lines: DataFrame
    replaced_orders: DataFrame
    replaced_lines: DataFrame


def refresh_customer_dimension(
    previous: DataFrame,
    upserted_customers: DataFrame,
    orders: DataFrame,
    merged: MergedOrders,
    as_of: date,
) -> DataFrame:
    """Refresh the customer dimension incrementally.

    ``upserted_customers`` holds the current profile of every customer who may have changed. These customers are
    recomputed, as are those with a replaced order, because min and max order dates cannot be retracted.
    All other customers only gain orders, so their existing aggregates are updated.
    """
    upserted_ids = upserted_customers.select("customer_id")
    retained = previous.join(
        broadcast_if_small(upserted_ids), "customer_id", "left_anti"
    )
    retained = retained.withColumn("loaded_at", current_timestamp())
    affected_users = merged.replaced_orders.select("user_id").union(
        upserted_ids.selectExpr(gold.CUSTOMER_USER_ID)
    )
    rebuild_ids = IdSet.of(affected_users.dropna(), "user_id")
    columns = [name for name in previous.columns if name in upserted_customers.columns]
    profiles = (
        rebuild_ids.within(retained, gold.CUSTOMER_USER_ID)
        .select(columns)
        .union(upserted_customers.select(columns))
    )
    rebuilt = gold.dim_customers(profiles, rebuild_ids.within(orders, "user_id"), as_of)

    new_activity = gold.aggregate_buyer_activity(merged.orders).toDF(
        "user_id", "new_orders", "first_new_date", "latest_new_date"
    )
    join_condition = expr(gold.CUSTOMER_USER_ID) == col("user_id")
    remaining = rebuild_ids.outside(retained, gold.CUSTOMER_USER_ID).join(
        broadcast_if_small(new_activity), join_condition, "left"
    )
    activity_updates = {
        "total_orders": col("total_orders") + zeroifnull("new_orders"),
        "first_order_date": least("first_order_date", "first_new_date"),
        "latest_order_date": greatest("latest_order_date", "latest_new_date"),
    }
    return rebuilt.unionByName(
        gold.build_customers_as_of(remaining.withColumns(activity_updates), as_of)
    )


def renewed_facts(
    previous: DataFrame,
    upserted_customers: DataFrame,
    customers: DataFrame,
    merged: MergedOrders,
) -> DataFrame:
    """Refresh the order fact table. Unchanged orders keep their totals but get upserted customers' addresses."""
    buyers = IdSet.of(merged.orders, "user_id").within(customers, gold.CUSTOMER_USER_ID)
    rebuilt = gold.sort_for_storage(
        gold.fct_orders(merged.orders, merged.lines, buyers)
    )

    addresses = gold.select_buyer_addresses(upserted_customers)
    renames = {name: f"new_{name}" for name in addresses.columns if name != "user_id"}
    new_addresses = broadcast_if_small(addresses.withColumnsRenamed(renames))
    retained = merged.ids.outside(previous, "order_id").join(
        new_addresses, col("customer_id") == col("user_id"), "left"
    )
    updated = retained.withColumns(
        {name: nvl2("user_id", new_name, name) for name, new_name in renames.items()}
    )
    return rebuilt.unionByName(updated.select(previous.columns))


def initialize_product_sales(dim_products: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute initial product sales, reusing the order counts of a dimension built from ``lines``.

    Orders are counted only for products missing from the dimension.
    """
    dim_ids = IdSet.of(dim_products, "product_id")
    unmatched_sales = gold.product_sales_summands(dim_ids.outside(lines, "product_id"))
    matched_sales = gold.product_sales_summands(
        dim_ids.within(lines, "product_id"), count_orders=False
    )
    return _sum_by_product(
        unmatched_sales,
        matched_sales,
        dim_products.selectExpr("product_id", "orders_containing_product AS orders"),
    )


def refresh_product_sales(
    previous: DataFrame, lines: DataFrame, merged: MergedOrders
) -> DataFrame:
    """Update product sales by subtracting the replaced lines and adding the new ones.

    Very large amounts are summed as doubles and cannot be subtracted exactly, so replacing one forces a
    full recompute.
    """
    added, removed = map(
        gold.product_sales_summands, (merged.lines, merged.replaced_lines)
    )
    measures = [name for name in previous.columns if name != "product_id"]
    if removed.dropna(
        "all", subset=[name for name in measures if name.endswith("_vast")]
    ).count():
        return gold.product_sales(lines, stored=True)
    return _sum_by_product(
        previous, added, removed.withColumns({name: -col(name) for name in measures})
    )


def _sum_by_product(*partial_sums: DataFrame) -> DataFrame:
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), partial_sums)
    return df.groupBy("product_id").agg(
        *(F.sum(name).alias(name) for name in df.columns if name != "product_id")
    )
