"""Daily incremental merge job. Accumulates all run dates, whereas the daily batch job keeps only the latest."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from tillhouse.incremental.catalogue import PriceHistory
from tillhouse.incremental.orders import OrderLineTable, OrderTable, order_changes
from tillhouse.incremental.renewal import (
    MergedOrders,
    refresh_customer_dimension,
    renewed_facts,
    refresh_product_sales,
    initialize_product_sales,
)
from tillhouse.incremental.upserts import (
    UpsertedTable,
    current_customers,
    current_products,
)
from tillhouse.ingest.bronze import BronzeHistory, parse_responses
from tillhouse.ingest.entities import ENTITIES, ORDERS, Entity
from tillhouse.ingest.extract import LINEAGE_COLUMNS, extract
from tillhouse.models import gold, silver
from tillhouse.operators.id_sets import IdSet
from tillhouse.operators.stages import broadcast_if_small
from tillhouse.periods import or_today
from tillhouse.quality.suite import SuiteResult, run_suite
from tillhouse.session import map_concurrently, run_jobs_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.journal import CommitLog
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import VersionedTable
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MERGED = "merged"


def run_date_history(warehouse: Warehouse, entity: Entity) -> BronzeHistory:
    """Return an entity's bronze history across all merged run dates."""
    return BronzeHistory(
        warehouse.spark, warehouse.bronze.folder(f"history/{entity.name}"), entity
    )


def merged_customers(warehouse: Warehouse) -> UpsertedTable:
    """Return the table holding each customer's latest profile across all merged run dates."""
    return current_customers(
        warehouse.spark, warehouse.silver.folder(f"{_MERGED}/customers")
    )


class DailyMerge:
    """Ingests each run date into bronze, merges it into silver, refreshes gold and runs the data quality suite.

    The first run is initialized from the warehouse's staging models. Orders are parsed once, on arrival, and
    their priced lines are persisted. Gold always matches a full rebuild, so even an order that is never resent
    shows its customer's current address and counts under its products' current categories.

    Each run updates the previous run's gold tables incrementally. It falls back to a full rebuild if that run
    was interrupted or another job has replaced the tables. The first run also rebuilds, unless ``is_built``
    indicates that gold was built from the current staging models.
    """

    def __init__(
        self,
        responses: Dataset,
        zone: LandingZone,
        warehouse: Warehouse,
        is_built: bool = False,
    ) -> None:
        self._responses = responses
        self._zone = zone
        self._warehouse = warehouse
        self._spark = warehouse.spark
        root = warehouse.silver.folder(_MERGED)
        self._journal = CommitLog(self._spark, f"{root}/merges")
        self.customers = merged_customers(warehouse)
        self.products = current_products(self._spark, f"{root}/products")
        self.prices = PriceHistory(self._spark, f"{root}/price_history")
        self.orders = OrderTable(self._spark, f"{root}/orders", gather=False)
        self.lines = OrderLineTable(self._spark, f"{root}/order_lines")
        self._sales = VersionedTable(self._spark, f"{root}/product_sales", dense=True)
        self._is_built = is_built

    def history(self, entity: Entity) -> BronzeHistory:
        """Return an entity's bronze history, partitioned by run date."""
        return run_date_history(self._warehouse, entity)

    def run(self, run_date: date | None = None) -> SuiteResult:
        """Process a run date (default: today). The run succeeded only if the result's ``passed`` is true.

        A failing stage raises, so later stages do not start. Rerun the same date to complete it.
        """
        run_date = or_today(run_date)
        is_gold_current = self._begin(run_date)
        bronze_tables = dict(
            map_concurrently(
                self._spark, lambda entity: self._deliver(entity, run_date), ENTITIES
            )
        )
        self._journal.add({"run_date": run_date.isoformat()})
        merged = self._merge(bronze_tables, run_date)
        tables = bronze_tables | self._renew_gold(
            run_date,
            merged if is_gold_current else None,
            bronze_tables["raw_customers"],
        )
        self._journal.add(
            {"run_date": run_date.isoformat(), "left": self._shared_folders()}
        )
        log.info("Merged run date %s", run_date)
        read_table = self._warehouse.table
        return run_suite(
            self._warehouse,
            tables=lambda name: tables.get(name) or read_table(name),
            stored=True,
        )

    def _begin(self, run_date: date) -> bool:
        """Initialize the silver tables on the first run, and return whether gold is up to date with them.

        Rejects a run date earlier than the previous one, because it would overwrite newer records.
        """
        last_commit = self._journal.latest()
        read_table = self._warehouse.table
        if last_commit is None:
            # A built dimension already holds the staged profiles; the view would recompute them from bronze.
            profiles = read_table(
                "dim_customers" if self._is_built else "stg_customers"
            )
            run_jobs_concurrently(
                self._spark,
                lambda: self.customers.start(
                    profiles.select(*silver.VIEW_COLUMNS["stg_customers"])
                ),
                lambda: self.products.start(read_table("stg_products")),
                lambda: self.orders.start(read_table("stg_orders")),
                lambda: self.lines.start(read_table("stg_orders")),
            )
            if self._is_built:
                self._sales.replace(
                    initialize_product_sales(
                        read_table("dim_products"), self.lines.read()
                    )
                )
            return self._is_built
        if run_date < date.fromisoformat(last_commit["run_date"]):
            raise ValueError(
                f"Run date {run_date} is older than {last_commit['run_date']}, which was merged before."
            )
        return last_commit.get("left") == self._shared_folders()

    def _deliver(self, entity: Entity, run_date: date) -> tuple[str, DataFrame]:
        extract(
            self._responses.table(entity.response_table), entity, self._zone, run_date
        )
        return entity.bronze_table, self.history(entity).load(self._zone, run_date)

    def _merge(
        self, bronze_tables: dict[str, DataFrame], run_date: date
    ) -> MergedOrders:
        def merge_products() -> None:
            catalogue = self.products.merge(
                silver.stg_products(bronze_tables["raw_products"]), run_date
            )
            self.prices.apply(catalogue.withColumn("run_date", lit(run_date)))

        merged, *_ = run_jobs_concurrently(
            self._spark,
            lambda: self._merge_orders(run_date),
            lambda: self.customers.merge(
                silver.stg_customers(bronze_tables["raw_customers"]), run_date
            ),
            merge_products,
        )
        return merged

    def _merge_orders(self, run_date: date) -> MergedOrders:
        # Only the responses carry the lineage needed to pick the latest of an order's duplicate records.
        changes = order_changes(
            parse_responses(self._responses, ORDERS, run_date)
        ).drop(*LINEAGE_COLUMNS)
        changed_ids = IdSet.of(changes, "order_id")
        replaced = [
            changed_ids.within(table.read(), "order_id")
            for table in (self.orders, self.lines)
        ]
        run_jobs_concurrently(
            self._spark,
            lambda: self.orders.upsert(changes),
            lambda: self.lines.merge(changes),
        )
        return MergedOrders(
            changed_ids,
            changes,
            changed_ids.within(self.lines.read(), "order_id"),
            *replaced,
        )

    def _renew_gold(
        self, run_date: date, merged: MergedOrders | None, profiles: DataFrame
    ) -> dict[str, DataFrame]:
        """Refresh the gold tables and return their upstream silver models.

        An incremental refresh assumes that gold is missing only the ``merged`` orders and the incoming
        ``profiles``. If ``merged`` is None, gold is fully rebuilt.
        """
        customers, products = (
            upserted.table.read().withColumn("loaded_at", current_timestamp())
            for upserted in (self.customers, self.products)
        )
        orders, lines, categories, incoming_ids = run_jobs_concurrently(
            self._spark,
            self.orders.read,
            self.lines.read,
            lambda: silver.build_category_lookup(products),
            lambda: broadcast_if_small(profiles.select("customer_id")),
        )
        items = silver.int_order_items(lines, categories)
        upserted_customers = customers.join(incoming_ids, "customer_id", "left_semi")

        def build_dim_customers() -> DataFrame:
            if merged:
                return refresh_customer_dimension(
                    self._stored_gold("dim_customers").read(),
                    upserted_customers,
                    orders,
                    merged,
                    run_date,
                )
            return gold.dim_customers(customers, orders, run_date)

        def build_dim_products() -> DataFrame:
            if merged:
                self._sales.replace(
                    refresh_product_sales(self._sales.read(), lines, merged)
                )
            else:
                self._sales.replace(gold.product_sales(lines, stored=True))
            return gold.join_product_sales(products, self._sales.read())

        def build_fct_orders() -> DataFrame:
            if merged:
                return renewed_facts(
                    self._stored_gold("fct_orders").read(),
                    upserted_customers,
                    customers,
                    merged,
                )
            return gold.sort_for_storage(gold.fct_orders(orders, lines, customers))

        builders = {
            "dim_customers": build_dim_customers,
            "dim_products": build_dim_products,
            "fct_orders": build_fct_orders,
            "mart_revenue_by_category": lambda: gold.mart_revenue_by_category(
                items, stored=True
            ),
        }
        map_concurrently(
            self._spark,
            lambda name: self._warehouse.gold.replace_table(name, builders[name]()),
            builders,
        )
        return {
            "stg_orders": orders,
            "stg_products": products,
            "stg_customers": customers,
            "int_order_items": items,
        }

    def _stored_gold(self, name: str) -> VersionedTable:
        return VersionedTable(self._spark, self._warehouse.gold.folder(name))

    def _shared_folders(self) -> list[str]:
        """Return the folders of tables that the next run depends on and other jobs, such as erasure, may replace."""
        tables = (
            self.customers.table,
            *map(self._stored_gold, ("dim_customers", "fct_orders")),
        )
        return [folder for table in tables for folder in table.folders().get(None, ())]
