"""Build a warehouse's silver views and gold tables from its bronze tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime
from functools import cached_property
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import gold, silver
from tillhouse.operators.stages import materialize, choose_scan_partitions
from tillhouse.session import map_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.tables import COMPACT_PARQUET_OPTIONS
from tillhouse.sources.warehouse import LAYER_TABLES, Warehouse
from tillhouse.streaming.ingestion import OrderIngestion

log = logging.getLogger(__name__)

# Direct dependencies of each model. Models are listed in topological order.
MODEL_INPUTS = {
    "stg_orders": ("raw_orders",),
    "stg_products": ("raw_products",),
    "stg_customers": ("raw_customers",),
    "int_order_items": ("stg_orders", "stg_products"),
    "dim_customers": ("stg_customers", "stg_orders"),
    "dim_products": ("stg_products", "int_order_items"),
    "fct_orders": ("stg_orders", "int_order_items", "dim_customers"),
    "mart_revenue_by_category": ("int_order_items",),
}

_STAGING_VIEWS = {
    "stg_orders": silver.stg_orders_sql,
    "stg_products": silver.stg_products_sql,
    "stg_customers": silver.stg_customers_sql,
}


class BuildError(RuntimeError):
    """Raised when models fail to build. Their downstream models were skipped, and all others were built."""

    def __init__(self, failed: dict[str, Exception], skipped: list[str]) -> None:
        super().__init__(
            f"Failed: {', '.join(failed)}. Skipped: {', '.join(skipped) or 'none'}."
        )
        self.failed = failed
        self.skipped = skipped


def resolve_upstream(names: Iterable[str]) -> set[str]:
    """Return the given models and their transitive dependencies, including bronze tables."""
    return {
        node
        for name in names
        for node in (name, *resolve_upstream(MODEL_INPUTS.get(name, ())))
    }


def build_models(
    warehouse: Warehouse,
    select: Iterable[str] = tuple(MODEL_INPUTS),
    as_of: date | None = None,
    loaded_at: datetime | None = None,
) -> list[str]:
    """Build the selected models and their dependencies, and return their names in build order.

    Each model starts as soon as its inputs are ready. ``as_of`` is the reference date for ages and tenures
    and defaults to today. ``loaded_at`` is the load timestamp and defaults to the time of each query.
    """
    required = resolve_upstream(select)
    names = [name for name in MODEL_INPUTS if name in required]
    num_item_consumers = sum("int_order_items" in MODEL_INPUTS[name] for name in names)
    builder = _ModelBuilder(
        warehouse, as_of, loaded_at, share_lines=num_item_consumers > 1
    )
    done_events = {name: Event() for name in names}
    built: set[str] = set()
    failed: dict[str, Exception] = {}

    def build_when_ready(name: str) -> None:
        try:
            if all(
                done_events[dep].wait() and dep in built
                for dep in MODEL_INPUTS[name]
                if dep in done_events
            ):
                builder.publish(name)
                built.add(name)
                log.info("Built %s", name)
        except Exception as error:
            log.error("Model %s failed: %s", name, error)
            failed[name] = error
        finally:
            done_events[name].set()

    map_concurrently(warehouse.spark, build_when_ready, names)
    if failed:
        errors = {name: failed[name] for name in names if name in failed}
        skipped = [name for name in names if name not in built and name not in failed]
        raise BuildError(errors, skipped) from next(iter(errors.values()))
    return names


def open_warehouse(
    spark: SparkSession, root: str, namespaces: Mapping[str, str | None] | None = None
) -> Warehouse:
    """Open the warehouse at ``root`` and register the tables and views of earlier applications in the catalog.

    This is a no-op with a persistent metastore, but Spark's default catalog starts empty in every application.
    """
    warehouse = Warehouse(spark, root, namespaces)
    for layer in warehouse.layers.values():
        for name in layer.stored_names():
            layer.attach_stored(name)
    OrderIngestion(warehouse)
    loaded_tables = {
        name for name in LAYER_TABLES["bronze"] if warehouse.bronze.has(name)
    }
    missing_views = [
        name for name in LAYER_TABLES["silver"] if not warehouse.silver.has(name)
    ]
    build_models(
        warehouse,
        [
            name
            for name in missing_views
            if resolve_upstream([name]).difference(MODEL_INPUTS) <= loaded_tables
        ],
    )
    return warehouse


def build_scratch_warehouse(
    dataset: Dataset,
    select: Collection[str],
    as_of: date | None = None,
    loaded_at: datetime | None = None,
) -> Warehouse:
    """Build a scratch warehouse with the selected models and bronze tables, backed by a dataset's files.

    A single small orders file is repartitioned into several so that line items can be parsed in parallel.
    """
    warehouse = Warehouse.scratch(
        dataset, *resolve_upstream(select).intersection(LAYER_TABLES["bronze"])
    )
    if "int_order_items" in select and (
        num_partitions := choose_scan_partitions(
            orders := warehouse.table("raw_orders")
        )
    ):
        warehouse.bronze.replace_table("raw_orders", orders.repartition(num_partitions))
    build_models(warehouse, select, as_of, loaded_at)
    return warehouse


class _ModelBuilder:
    """Publishes individual models. With ``share_lines``, the orders are parsed once for all gold tables."""

    def __init__(
        self,
        warehouse: Warehouse,
        as_of: date | None,
        loaded_at: datetime | None,
        share_lines: bool,
    ) -> None:
        self._warehouse = warehouse
        self._as_of = as_of
        self._loaded_at = loaded_at
        self._share_lines = share_lines

    def publish(self, name: str) -> None:
        """Publish a model whose inputs are ready."""
        if name in LAYER_TABLES["gold"]:
            self._warehouse.gold.replace_table(name, self._gold_rows(name))
        elif name in _STAGING_VIEWS:
            view_sql = _STAGING_VIEWS[name](
                self._warehouse.bronze.qualified(*MODEL_INPUTS[name]), self._loaded_at
            )
            self._warehouse.silver.publish_view(
                name, silver.VIEW_COLUMNS[name], view_sql
            )
        else:
            self._warehouse.silver.publish_view(
                name, silver.VIEW_COLUMNS[name], self._items_sql()
            )
            if self._share_lines:
                self._lines = materialize(self._lines, **COMPACT_PARQUET_OPTIONS)

    def _items_sql(self) -> str:
        orders, products = map(
            self._warehouse.silver.qualified, MODEL_INPUTS["int_order_items"]
        )
        return silver.int_order_items_sql(
            f"({silver.order_lines_sql(orders)})", products
        )

    @cached_property
    def _lines(self) -> DataFrame:
        """Line items before the product join, so that only the mart incurs the cost of that join."""
        return silver.order_lines(self._warehouse.table("stg_orders"))

    def _gold_rows(self, name: str) -> DataFrame:
        table = self._warehouse.table
        if name == "dim_customers":
            return gold.dim_customers(
                table("stg_customers"), table("stg_orders"), self._as_of
            )
        if name == "dim_products":
            return gold.dim_products(
                table("stg_products"), self._lines, stored=self._share_lines
            )
        if name == "fct_orders":
            return gold.sort_for_storage(
                gold.fct_orders(
                    table("stg_orders"), self._lines, table("dim_customers")
                )
            )
        items = silver.int_order_items(
            self._lines, silver.build_category_lookup(table("stg_products"))
        )
        return gold.mart_revenue_by_category(items, stored=self._share_lines)
