"""Registry of a warehouse's streaming jobs, keyed by the name used to start them and read their results."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from tillhouse.plans.build import MODEL_INPUTS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingestion import ORDERS_TABLE, OrderIngestion
from tillhouse.streaming.jobs import StreamJob
from tillhouse.streaming.orders import EventDeduplication, OrderStatus
from tillhouse.streaming.suspicion import SuspiciousOrders
from tillhouse.streaming.timelines import CustomerSessions, PendingResolution
from tillhouse.streaming.totals import (
    CategoryRevenue,
    HourlyRevenue,
    QualityMonitor,
    TrendingProducts,
)

# Factories for the jobs that manage their own tables. Each takes the warehouse and the job's folder.
_JOB_FACTORIES: dict[str, Callable[[Warehouse, str], StreamJob]] = {
    "dedup": lambda warehouse, folder: EventDeduplication(warehouse.spark, folder),
    "order-status": lambda warehouse, folder: OrderStatus(warehouse.spark, folder),
    "hourly-revenue": lambda warehouse, folder: HourlyRevenue(warehouse.spark, folder),
    "category-revenue": lambda warehouse, folder: CategoryRevenue(
        warehouse.spark, folder, partial(_load_latest_staging, warehouse)
    ),
    "trending": lambda warehouse, folder: TrendingProducts(warehouse.spark, folder),
    "pending": lambda warehouse, folder: PendingResolution(warehouse.spark, folder),
    "sessions": lambda warehouse, folder: CustomerSessions(warehouse.spark, folder),
    "quality": lambda warehouse, folder: QualityMonitor(warehouse.spark, folder),
    "suspicious": lambda warehouse, folder: SuspiciousOrders(
        warehouse.spark, folder, warehouse.table(ORDERS_TABLE)
    ),
}

JOB_NAMES = ("ingest", *_JOB_FACTORIES)


def load_job(name: str, warehouse: Warehouse) -> StreamJob:
    """Return the named job, backed by its existing tables and checkpoint in the warehouse."""
    if name == "ingest":
        return OrderIngestion(warehouse)
    return _JOB_FACTORIES[name](warehouse, f"{warehouse.root}/streams/{name}")


def _load_latest_staging(warehouse: Warehouse, staging_model: str) -> DataFrame:
    """Load a staging model from the latest bronze table, which another application may have updated."""
    warehouse.bronze.attach_stored(*MODEL_INPUTS[staging_model])
    return warehouse.table(staging_model)
