"""Identify bronze records that the silver models would drop or fail to process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from tillhouse.functions import json_values, scalars
from tillhouse.models import items, silver
from tillhouse.operators.stages import (
    with_pushdown_barrier,
    materialize,
    repartition_if_small,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.warehouse import Warehouse

# Staging drops rows with a null in any of these columns. Each column maps to its rejection reason.
_REQUIRED_COLUMNS = {
    "raw_orders": {"order_id": "null_id", "user_id": "null_user_id"},
    "raw_products": {"product_id": "null_id"},
    "raw_customers": {"customer_id": "null_id", "email": "null_email"},
}

_DEDUPLICATING_MODELS = {
    "raw_products": silver.stg_products,
    "raw_customers": silver.stg_customers,
}


def rejected_rows(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Return the full rows of a bronze table that its staging model drops, with a ``reason`` column.

    To identify which row deduplication retains, even among exact duplicates, rows are assigned IDs
    and passed through the staging model itself. The IDs are materialized first so that a task retry
    cannot assign different ones.
    """
    reasons = [
        when(col(column).isNull(), reason)
        for column, reason in _REQUIRED_COLUMNS[table_name].items()
    ]
    if table_name not in _DEDUPLICATING_MODELS:
        return raw_df.withColumn("reason", coalesce(*reasons)).filter(
            "reason IS NOT NULL"
        )
    indexed_df = materialize(raw_df.withColumn("row_id", monotonically_increasing_id()))
    retained_ids = _DEDUPLICATING_MODELS[table_name](
        indexed_df, carry=["row_id"]
    ).select("row_id")
    rejected_df = indexed_df.join(retained_ids, "row_id", "left_anti").drop("row_id")
    return rejected_df.withColumn("reason", coalesce(*reasons, lit("superseded")))


def quarantine_rejects(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write each bronze table's rejected rows to the silver table ``<name>_rejects`` and return those tables."""

    def quarantine_table(name: str) -> tuple[str, DataFrame]:
        warehouse.silver.replace_table(
            f"{name}_rejects", rejected_rows(name, warehouse.table(name))
        )
        return name, warehouse.silver.table(f"{name}_rejects")

    return dict(map_concurrently(warehouse.spark, quarantine_table, _REQUIRED_COLUMNS))


def find_item_problems(raw_orders: DataFrame) -> DataFrame:
    """Return one row per bronze order problem that would make the line-item model fail or under-report revenue.

    Order-level problems have a null ``item_position``. Orders that are complete according to the fast
    typed parse skip further validation.
    """
    is_complete_sql = f"item.id IS NOT NULL AND item.quantity IS NOT NULL AND {scalars.finite_or_null('item.price')} IS NOT NULL"
    is_valid_sql = f"exists(array({items.parse_well_formed_items('text')}), list -> size(list) > 0 AND forall(list, item -> {is_complete_sql}))"
    flagged_orders = (
        repartition_if_small(raw_orders.select("order_id", "user_id", "products"))
        .withColumn("text", expr(json_values.unwrap_json_string("products")))
        .withColumn("is_sound", expr(is_valid_sql))
    )
    candidate_orders = (
        with_pushdown_barrier(flagged_orders)
        .filter("is_sound IS NOT TRUE")
        .withColumn("items", expr(items.parse_items_as_text("text")))
    )
    exploded_items = candidate_orders.selectExpr(
        "order_id",
        "user_id",
        """CASE WHEN products IS NULL THEN 'null_products' WHEN items IS NULL THEN 'not_array'
                WHEN size(items) = 0 THEN 'empty_array' END AS order_problem""",
        "posexplode_outer(items) AS (position, item)",
    )
    field_problem_exprs = [
        f"CASE WHEN item.{key} IS NULL THEN 'no_{key}' WHEN {scalars.parse_integer(f'item.{key}')} IS NULL "
        f"THEN 'bad_{key}' END"
        for key in items.INTEGER_KEYS
    ] + [
        f"CASE WHEN {scalars.parse_finite_double('item.price')} IS NULL THEN 'no_price' END"
    ]
    problems_sql = f"if(item IS NULL, array(coalesce(order_problem, 'not_object')), array({', '.join(field_problem_exprs)}))"
    return exploded_items.selectExpr(
        "order_id",
        "user_id",
        "bigint(position + 1) AS item_position",
        f"explode({problems_sql}) AS problem",
    ).filter("problem IS NOT NULL")
