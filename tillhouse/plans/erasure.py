"""Erase inactive customers' profiles from every layer while retaining their orders and all revenue."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from tillhouse.incremental.daily import merged_customers, run_date_history
from tillhouse.ingest.entities import CUSTOMERS, ORDERS, Entity
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import materialize_and_measure
from tillhouse.session import map_concurrently
from tillhouse.sources.tables import VersionedTable
from tillhouse.sources.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

PERSONAL_FACT_COLUMNS = ("customer_name", "customer_city", "customer_country")


@dataclass(frozen=True)
class ErasureResult:
    """Per-customer status (``customer_id``, ``last_active``, ``erased``) and obsolete directories not yet deleted."""

    customers: DataFrame
    folders_to_delete: list[str]


def get_last_activity(
    profiles: DataFrame, orders: DataFrame, stream_orders: DataFrame
) -> DataFrame:
    """Return the latest registration or order timestamp for each customer with a bronze profile."""
    events = (
        profiles.selectExpr(
            "customer_id", "registered_at AS time", "true AS has_profile"
        )
        .union(orders.selectExpr("string(user_id)", "date", "false"))
        .union(stream_orders.selectExpr("customer_id", "ingested_at", "false"))
    )
    latest = events.groupBy("customer_id").agg(
        F.max("time").alias("last_active"), F.max("has_profile").alias("known")
    )
    return latest.filter("customer_id IS NOT NULL AND known").drop("known")


def erase_inactive_customers(warehouse: Warehouse, cutoff: datetime) -> ErasureResult:
    """Erase customers last active before ``cutoff``. Customers with no activity timestamp are retained.

    Rows accumulated by the daily merge count as activity and are erased too, so the next merge cannot restore an
    erased customer. The gold tables end up matching a full rebuild, without parsing any orders. Bronze is updated
    last, so retrying an interrupted run finds the same customers. Superseded table versions are purged only if
    this application wrote them. The library deletes nothing else, so the erasure is only complete once the
    ``folders_to_delete`` and any landing zone files have also been deleted.
    """
    profiles, orders = (
        _union_bronze_and_merged(warehouse, entity) for entity in (CUSTOMERS, ORDERS)
    )
    activity = get_last_activity(profiles, orders, warehouse.table("streaming_orders"))
    flagged = activity.withColumn(
        "erased", (col("last_active") < cutoff).eqNullSafe(True)
    )
    customers, metrics = materialize_and_measure(flagged, erased=count_if("erased"))
    erased_ids = customers.filter("erased").select("customer_id", "erased")
    layers = {
        "dim_customers": warehouse.gold,
        "fct_orders": warehouse.gold,
        "raw_customers_rejects": warehouse.silver,
    }
    derived_tables = [
        (layer, name) for name, layer in layers.items() if layer.has(name)
    ]
    source_table = (warehouse.bronze, "raw_customers")
    merged = merged_customers(warehouse).table
    history = run_date_history(warehouse, CUSTOMERS).table
    if metrics["erased"]:
        publish_merged, publish_history = (
            _stage_erasure(table, erased_ids) for table in (merged, history)
        )
        map_concurrently(
            warehouse.spark,
            lambda table: _erase_from_table(*table, erased_ids),
            derived_tables,
        )
        publish_merged()
        _erase_from_table(*source_table, erased_ids)
        publish_history()
    tables = (
        VersionedTable(warehouse.spark, layer.folder(name))
        for layer, name in (*derived_tables, source_table)
    )
    folders_to_delete = [
        folder for table in (*tables, merged, history) for folder in table.purge()
    ]
    log.info(
        "Erased %d customers; %d folders of earlier runs have yet to be deleted",
        metrics["erased"],
        len(folders_to_delete),
    )
    return ErasureResult(customers, folders_to_delete)


def count_remaining_rows(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Add row counts per ``customer_id`` from the bronze, dimension and fact tables, to verify an erasure."""
    has_pii = f"coalesce({', '.join(PERSONAL_FACT_COLUMNS)}) IS NOT NULL"
    rows = (
        warehouse.table("raw_customers")
        .selectExpr("customer_id", "'profile' AS kind", "false AS is_personal_fact")
        .union(
            warehouse.table("dim_customers").selectExpr(
                "customer_id", "'dimension'", "false"
            )
        )
        .union(
            warehouse.table("fct_orders").selectExpr(
                "customer_id_str", "'fact'", has_pii
            )
        )
    )
    counts = rows.groupBy("customer_id").agg(
        *(
            count_if(col("kind") == kind).alias(f"{kind}_rows")
            for kind in ("profile", "dimension", "fact")
        ),
        count_if("is_personal_fact").alias("personal_fact_rows"),
    )
    return customers.join(counts, "customer_id", "left").fillna(0)


def _union_bronze_and_merged(warehouse: Warehouse, entity: Entity) -> DataFrame:
    merged = run_date_history(warehouse, entity).table.read().drop("run_date")
    return warehouse.table(entity.bronze_table).unionByName(merged)


def _stage_erasure(table: VersionedTable, erased_ids: DataFrame) -> Callable[[], None]:
    """Stage a table version without the erased customers and return its publish callback. No-op for an empty table."""
    if table.is_empty():
        return lambda: None
    return table.prepare_replacement(
        lookup_join(table.read(), erased_ids, "customer_id", "left_anti")
    )


def _erase_from_table(layer: Layer, name: str, erased_ids: DataFrame) -> None:
    rows = layer.table(name)
    if name == "fct_orders":
        flagged = lookup_join(
            rows,
            erased_ids.withColumnRenamed("customer_id", "customer_id_str"),
            "customer_id_str",
        )
        redacted_columns = {
            column: when(isnull("erased"), col(column))
            for column in PERSONAL_FACT_COLUMNS
        }
        layer.replace_table(name, flagged.withColumns(redacted_columns).drop("erased"))
    else:
        layer.replace_table(
            name, lookup_join(rows, erased_ids, "customer_id", "left_anti")
        )
