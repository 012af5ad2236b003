"""Streaming queries over a directory of input tables. Each processes all available input and then stops."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ingest.bronze import item_count
from tillhouse.ingest.entities import ORDERS
from tillhouse.ingest.extract import extract_all
from tillhouse.models.frames import ModelFrames
from tillhouse.periods import RESTART_DATE
from tillhouse.session import create_scratch_dir
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingestion import LandedOrderStream, OrderIngestion
from tillhouse.streaming.jobs import StreamJob
from tillhouse.streaming.messages import read_messages
from tillhouse.streaming.orders import EventDeduplication, OrderStatus
from tillhouse.streaming.replay import DeadLetterReplay
from tillhouse.streaming.suspicion import SuspiciousOrders
from tillhouse.streaming.timelines import CustomerSessions, PendingResolution
from tillhouse.streaming.totals import (
    CategoryRevenue,
    HourlyRevenue,
    QualityMonitor,
    TrendingProducts,
)


def stream_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order messages and return the events in the bronze stream table."""
    return _run_ingestion(spark, data_dir).result().drop("ingested_at")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order messages and return the dead letters with hex-encoded payloads."""
    dead_letters = _run_ingestion(spark, data_dir).dead_letters()
    return dead_letters.select(
        "message_id", "publish_time", "reason", F.hex("data").alias("data_hex")
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order messages, replay the repairable dead letters twice, and report on each dead letter."""
    replay_job = DeadLetterReplay(_run_ingestion(spark, data_dir))
    replay_job.replay()
    replay_job.replay()
    return replay_job.report()


def stream_landed_orders(
    spark: SparkSession, data_dir: str, restart_after: date = RESTART_DATE
) -> DataFrame:
    """Stream landed order files into a history table, restarting the stream after the given run date."""
    dataset = Dataset(spark, data_dir)
    landing_zone = LandingZone.scratch(spark)
    run_dates = dataset.run_dates(ORDERS.response_table)
    stream = LandedOrderStream(landing_zone, create_scratch_dir(spark, "landed-orders"))
    for is_restart in (False, True):
        extract_all(
            dataset,
            [ORDERS],
            landing_zone,
            [day for day in run_dates if (day > restart_after) == is_restart],
        )
        stream.start().awaitTermination()
    return stream.result().select("*", item_count()).drop("products")


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the deduplicated order events."""
    return _run_stream_job(EventDeduplication, spark, data_dir)


def stream_order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the latest state of each streamed order."""
    return _run_stream_job(OrderStatus, spark, data_dir)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of on-time events by hour and status."""
    return _run_stream_job(HourlyRevenue, spark, data_dir)


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed revenue by day, category and country."""
    return _run_stream_job(
        CategoryRevenue, spark, data_dir, ModelFrames(spark, data_dir).table
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by order count per one-hour window, sliding every 15 minutes."""
    return _run_stream_job(TrendingProducts, spark, data_dir)


def stream_pending_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pending order to its resolutions within the next hour, or mark it ``unanswered``."""
    return _run_stream_job(PendingResolution, spark, data_dir)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's streamed events into shopping sessions."""
    return _run_stream_job(CustomerSessions, spark, data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rate of bad messages, flagging hours that exceed the alert threshold."""
    return _run_stream_job(QualityMonitor, spark, data_dir)


def stream_suspicious_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed orders for amount anomalies and bursts, seeding profiles from ``streaming_orders``."""
    return _run_stream_job(
        SuspiciousOrders,
        spark,
        data_dir,
        Dataset(spark, data_dir).table("streaming_orders"),
    )


def _read_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, Dataset(spark, data_dir).path("order_messages"))


def _run_ingestion(spark: SparkSession, data_dir: str) -> OrderIngestion:
    job = OrderIngestion(Warehouse.scratch(Dataset(spark, data_dir)))
    job.catch_up(_read_order_messages(spark, data_dir))
    return job


def _run_stream_job(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, *job_args: object
) -> DataFrame:
    return job_cls(spark, create_scratch_dir(spark, "stream"), *job_args).catch_up(
        _read_order_messages(spark, data_dir)
    )
