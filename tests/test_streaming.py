"""Streaming results are independent of batch boundaries, restarts and replays. All messages are synthetic."""

from __future__ import annotations

import json
import logging
import random
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_shop
from tests.support import (
    JSON_INJECTION_SUFFIXES,
    arrow_table,
    assert_same_rows,
    make_event,
    create_df,
    messages,
    utc_timestamp,
    collect_sorted_rows,
    run_in_duckdb,
    write_dataset,
)
from tillhouse.duckdb_statements import standalone_statement
from tillhouse.plans.build import build_scratch_warehouse
from tillhouse.schemas import ORDER_MESSAGES, RAW_PRODUCTS_SCHEMA, STREAMING_ORDERS
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.tables import AppendOnlyTable, DatePartitioning, VersionedTable
from tillhouse.streaming.jobs import start_stream
from tillhouse.streaming.messages import from_kafka, parse_messages, read_messages
from tillhouse.streaming.registry import load_job
from tillhouse.streaming.replay import DeadLetterReplay, repair_messages
from tillhouse.streaming.suspicion import SuspiciousOrders

STATEMENTS = {
    "ingest": "stream_orders_ingest",
    "dedup": "stream_dedup_orders",
    "order-status": "stream_order_status_upsert",
    "hourly-revenue": "stream_hourly_revenue",
    "category-revenue": "stream_category_revenue",
    "trending": "stream_trending_products",
    "pending": "stream_pending_resolution",
    "sessions": "stream_customer_sessions",
    "quality": "stream_quality_monitor",
}


class FileStreamSource:
    """A directory of message files, read as a stream with one micro-batch per file."""

    def __init__(self, spark, input_dir):
        self._spark = spark
        self._folder = input_dir
        input_dir.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            file_index = len(list(self._folder.iterdir()))
            pq.write_table(
                arrow_table(ORDER_MESSAGES, rows),
                self._folder / f"{file_index}.parquet",
            )
        return read_messages(self._spark, str(self._folder), max_files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture(scope="module")
def traffic():
    """Return a shuffled mix of edge-case messages, random events spanning midnight, redeliveries and retries."""
    rng = random.Random(1)
    rows = []
    for message_id in range(100, 220):
        sent_at = utc_timestamp("2026-04-01T18:00") + timedelta(
            minutes=15 * rng.randrange(48)
        )
        ids = {
            "customer_id": str(rng.choice([1, 1, 2, 3])),
            "product_id": str(rng.randrange(8)),
        }
        status = rng.choice(["pending", "pending", "confirmed", "cancelled"])
        body = make_event(
            f"o{rng.randrange(8)}",
            sent_at.isoformat(),
            amount=rng.randint(-99, 9999) / 1000,
            status=status,
        )
        rows.append(
            (
                message_id,
                sent_at + timedelta(minutes=rng.choice([0, 60, 61])),
                json.dumps(body | ids).encode(),
            )
        )
    retries = [
        (message_id + 1000, published_at + timedelta(minutes=30), data)
        for message_id, published_at, data in rows[:30]
    ]
    rows += [*rows[20:50], *retries, *awkward_shop.ORDER_MESSAGES]
    rng.shuffle(rows)
    return rows


def inject_failure_after_write(job, stream):
    """Run the job and fail it after it writes its next batch but before it commits the checkpoint."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError("lost the machine")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        job.catch_up(stream)


@pytest.mark.parametrize("name", STATEMENTS)
def test_results_match_duckdb_across_batches_restarts_and_replays(
    spark, inbox, traffic, tmp_path, name
):
    data_dir = write_dataset(
        tmp_path / "input", **awkward_shop.TABLES | {"order_messages": traffic}
    )
    warehouse = build_scratch_warehouse(
        Dataset(spark, data_dir), ["stg_products", "stg_customers"]
    )
    load_job(name, warehouse).catch_up(inbox.deliver(traffic[0::3]))
    inject_failure_after_write(load_job(name, warehouse), inbox.deliver(traffic[1::3]))
    result = load_job(name, warehouse).catch_up(inbox.deliver(traffic[2::3]))
    assert_same_rows(
        result.drop("ingested_at"),
        run_in_duckdb(standalone_statement(STATEMENTS[name]), data_dir),
    )


def test_parse_messages_reports_first_matching_rejection_reason(spark):
    cases = [
        (
            make_event("a", "2026-04-01T12:00:00+02:00", amount="-0.5", product_id=7),
            None,
        ),
        (f" {json.dumps(make_event(''))}\n", None),
        (b"\xc3(", "bad_encoding"),
        *(
            (text, "not_json_object")
            for text in ["", "null", "[{}]", "5", '{"a": 1', "{}{}", "{} x"]
        ),
        *(
            (json.dumps(make_event("a")) + suffix, "not_json_object")
            for suffix in JSON_INJECTION_SUFFIXES
        ),
        *(
            (body, "missing_field")
            for body in [
                {},
                make_event(None),
                make_event(["a"], amount="x"),
                make_event("a", amount=None),
            ]
        ),
        *(
            (make_event("a", "soon", amount=amount), "bad_amount")
            for amount in ["12,50", "NaN", "", {}, True]
        ),
        *(
            (make_event("a", time), "bad_event_time")
            for time in ["", "2026-04-01", "2026-02-30T00:00:00", 5]
        ),
    ]
    parsed = parse_messages(
        create_df(spark, ORDER_MESSAGES, messages(*(body for body, _ in cases)))
    )
    assert [
        reason for _, reason in collect_sorted_rows(parsed, "message_id", "reason")
    ] == [reason for _, reason in cases]


def test_replay_preserves_ingestion_timestamps_without_duplicating_dead_letters(
    inbox, warehouse
):
    initial_rows = collect_sorted_rows(
        load_job("ingest", warehouse).catch_up(
            inbox.deliver(messages(make_event("a"), b"\xff"))
        )
    )
    inject_failure_after_write(
        load_job("ingest", warehouse), inbox.deliver(messages(make_event("b"), ""))
    )
    job = load_job("ingest", warehouse)
    final_rows = collect_sorted_rows(job.catch_up(inbox.deliver()))
    assert (
        final_rows[:1] == initial_rows
        and len(final_rows) == 2
        and final_rows[0][-1] < final_rows[1][-1]
    )
    assert collect_sorted_rows(job.dead_letters(), "reason", "data") == [
        ("bad_encoding", b"\xff"),
        ("not_json_object", b""),
    ]


def test_quarantines_messages_with_late_or_missing_event_time(inbox, warehouse):
    job = load_job("hourly-revenue", warehouse)
    batch = messages(
        make_event("in time", "2026-04-01T11:00:00"),
        make_event("late", "2026-04-01T10:59:59"),
        make_event("untimed"),
    )
    assert collect_sorted_rows(job.catch_up(inbox.deliver(batch)), "event_count") == [
        (1,)
    ]
    assert collect_sorted_rows(job.set_aside(), "order_id") == [("late",), ("untimed",)]


def test_late_event_merges_sessions_across_midnight(inbox, warehouse):
    job = load_job("sessions", warehouse)
    initial_batch = messages(
        make_event("a", "2026-04-01T23:20:00"), make_event("b", "2026-04-02T00:20:00")
    )
    assert job.catch_up(inbox.deliver(initial_batch)).count() == 2
    merged = job.catch_up(
        inbox.deliver(messages(make_event("a", "2026-04-01T23:50:00")))
    )
    assert collect_sorted_rows(merged) == [
        (
            "1",
            utc_timestamp("2026-04-01T23:20"),
            utc_timestamp("2026-04-02T00:20"),
            3,
            2,
        )
    ]


def test_alerts_only_when_bad_message_rate_exceeds_five_percent(
    inbox, warehouse, caplog
):
    job = load_job("quality", warehouse)
    with caplog.at_level(logging.WARNING, "tillhouse"):
        assert collect_sorted_rows(
            job.catch_up(inbox.deliver(messages(*19 * [make_event("a")], "junk"))),
            "alert",
        ) == [(False,)]
        assert "too many bad messages" not in caplog.text
        assert collect_sorted_rows(
            job.catch_up(inbox.deliver(messages(make_event("b", amount=0)))), "alert"
        ) == [(True,)]
        assert "too many bad messages" in caplog.text


def test_flags_unusual_amounts_and_bursts_until_baseline_adapts(spark, inbox, tmp_path):
    history_time = utc_timestamp("2026-03-20")
    history = [
        (
            f"h{n}",
            str(n % 20),
            str(n % 7),
            10.0 + n % 5,
            "confirmed",
            history_time,
            history_time,
        )
        for n in range(400)
    ]

    def create_scorer():
        return SuspiciousOrders(
            spark, str(tmp_path / "job"), create_df(spark, STREAMING_ORDERS, history)
        )

    normal = [
        make_event(f"usual {n}", customer_id=str(n), amount=12.0) for n in range(5, 15)
    ]
    burst = [make_event(f"burst {n}", customer_id="2", amount=11.0) for n in range(12)]
    outliers = [make_event(f"large {n}", amount=5000.0) for n in range(3)]
    inject_failure_after_write(
        create_scorer(),
        inbox.deliver(
            messages(*normal, *burst, *outliers, make_event("free", amount=0))
        ),
    )
    next_batch = messages(
        outliers[0], make_event("learned", amount=5000.0), published="2026-04-02T12:00"
    )
    reasons = collect_sorted_rows(
        create_scorer().catch_up(inbox.deliver(next_batch)), "order_id", "reason"
    )
    assert len(reasons) == len(dict(reasons)) == 27
    assert {(order_id.split()[0], reason) for order_id, reason in reasons} == {
        ("usual", None),
        ("burst", None),
        ("burst", "burst"),
        ("large", "unusual_amount"),
        ("free", "nonpositive_amount"),
        ("learned", None),
    }
    # With 10 * 20 / 380 expected orders, five prior orders give a score of 3.7 and six give 4.3.
    assert [dict(reasons)[f"burst {n}"] for n in range(12)] == 6 * [None] + 6 * [
        "burst"
    ]


def test_scores_are_independent_of_batch_boundaries(spark, traffic, tmp_path):
    sorted_rows = sorted(set(traffic), key=lambda row: (row[1], row[0]))
    history = create_df(spark, STREAMING_ORDERS, awkward_shop.STREAMING_ORDERS)
    batch_splits = {
        "whole": [sorted_rows],
        "cut": [sorted_rows[:70], sorted_rows[70:71], sorted_rows[71:]],
    }
    scores = []
    for name, batches in batch_splits.items():
        job, source = SuspiciousOrders(
            spark, str(tmp_path / name), history
        ), FileStreamSource(spark, tmp_path / f"{name} inbox")
        scores.append([job.catch_up(source.deliver(batch)) for batch in batches][-1])
    assert collect_sorted_rows(scores[0]) == collect_sorted_rows(scores[1])
    assert scores[0].count() == scores[0].select("order_id").distinct().count()


@pytest.mark.parametrize("name", ["sessions", "pending", "trending"])
def test_batch_io_is_constant_for_continuously_active_customer(
    inbox, warehouse, monkeypatch, name
):
    def make_batch(hour):
        times = (
            utc_timestamp("2026-04-01") + timedelta(hours=hour, minutes=minute)
            for minute in range(0, 60, 10)
        )
        return messages(*(make_event(f"o{hour}", time.isoformat()) for time in times))

    def fail_on_read(*_):
        raise AssertionError("a batch read a stored table")

    job = load_job(name, warehouse)
    monkeypatch.setattr(VersionedTable, "read", fail_on_read)
    job.start(inbox.deliver(*map(make_batch, range(4)))).awaitTermination()
    output_dirs = Path(job.folder.removeprefix("file:")).glob("*/data/*")
    row_counts = [
        sum(pq.read_metadata(file).num_rows for file in path.rglob("*.parquet"))
        for path in output_dirs
    ]
    assert len(row_counts) == 4 and len(set(row_counts)) == 1


def test_late_arriving_product_is_categorized_in_subsequent_batches(
    spark, inbox, tmp_path
):
    warehouse = build_scratch_warehouse(
        Dataset(spark, write_dataset(tmp_path / "input")),
        ["stg_products", "stg_customers"],
    )
    job = load_job("category-revenue", warehouse)
    job.catch_up(inbox.deliver(messages(make_event("a", status="confirmed"))))
    external_writer = VersionedTable(spark, warehouse.bronze.folder("raw_products"))
    external_writer.replace(
        create_df(spark, RAW_PRODUCTS_SCHEMA, [{"product_id": 1, "category": "toys"}])
    )
    result = job.catch_up(inbox.deliver(messages(make_event("b", status="confirmed"))))
    assert collect_sorted_rows(result, "product_category", "event_count") == [
        ("toys", 1),
        ("unknown", 1),
    ]


def test_repair_messages_applies_only_safe_repairs(spark):
    valid = json.dumps(make_event('a}{"', amount=1.5, extra={"nested": {}}))
    repairable = [
        f" [ {valid}\n]",
        f"{valid}{valid}",
        f"\t{valid} \n {valid}",
        f"{valid} junk }} ]",
        f"{valid}}}",
    ]
    unrepairable = [
        f"[{valid},{valid}]",
        f"[[{valid}]]",
        f"[{valid}] x",
        f'{valid} "x"',
        f"{valid}{{}}",
        valid * 3,
    ]
    cases = [
        *((text, 1.5) for text in repairable),
        *(
            (text, None)
            for text in [
                *unrepairable,
                valid[:-1],
                f"x{valid}",
                "",
                b"\xff" + valid.encode(),
            ]
        ),
        (f"[{json.dumps(make_event('a', 'soon', amount='-12,50'))}]", -12.5),
        *(
            (make_event("a", amount=amount), None)
            for amount in ["1,5", "1,500", "1.000,50", "+1,50", "NaN"]
        ),
    ]
    repaired = repair_messages(
        create_df(spark, ORDER_MESSAGES, messages(*(body for body, _ in cases)))
    )
    expected = [
        (message_id, amount, None)
        for message_id, (_, amount) in enumerate(cases)
        if amount
    ]
    assert (
        collect_sorted_rows(repaired, "message_id", "amount", "event_time") == expected
    )


def test_repaired_message_is_written_to_bronze_exactly_once_despite_crash_and_redeliveries(
    inbox, warehouse
):
    batch = messages(
        make_event("sound"),
        make_event("comma", amount="1,50"),
        make_event("comma", amount="1,50"),
        "junk",
    )
    ingest_job = load_job("ingest", warehouse)
    ingest_job.catch_up(inbox.deliver([*batch, batch[1]]))
    inject_failure_after_write(
        DeadLetterReplay(ingest_job), ingest_job.follow_dead_letters()
    )
    ingest_job.catch_up(inbox.deliver([batch[1]]))
    for _ in range(2):
        DeadLetterReplay(ingest_job).replay()
    assert collect_sorted_rows(
        ingest_job.result().filter("ingested_at IS NOT NULL"), "order_id"
    ) == 2 * [("comma",)] + [("sound",)]
    assert ingest_job.dead_letters().count() == 5
    report = collect_sorted_rows(
        DeadLetterReplay(ingest_job).report(),
        "message_id",
        "replayed",
        "amount",
        "stored_rows",
    )
    assert report == [(1, True, 1.5, 2), (2, True, 1.5, 2), (3, False, None, None)]


def test_from_kafka_converts_records_to_messages_with_unique_ids(spark):
    sent_at = utc_timestamp("2026-04-01")
    rows = [
        (partition, offset, sent_at, b"{}") for partition in (0, 1) for offset in (0, 1)
    ]
    converted = from_kafka(
        create_df(
            spark,
            "partition bigint, offset bigint, timestamp timestamp, value binary",
            rows,
        )
    )
    assert converted.dtypes == create_df(spark, ORDER_MESSAGES, []).dtypes
    assert converted.select("message_id").distinct().count() == 4


def test_stream_with_new_checkpoint_appends_without_overwriting_batches(
    spark, inbox, tmp_path
):
    table = AppendOnlyTable(spark, str(tmp_path / "table"), ORDER_MESSAGES)
    stream = inbox.deliver(messages("a"))
    for checkpoint in ("first", "first", "second"):
        start_stream(
            stream.writeStream.foreachBatch(table.append), str(tmp_path / checkpoint)
        ).awaitTermination()
    assert table.read().count() == 2


def test_date_filter_prunes_partitions(spark, inbox, tmp_path, capsys):
    partitioning = DatePartitioning("day", "to_date(publish_time)")
    table = AppendOnlyTable(
        spark, str(tmp_path / "table"), ORDER_MESSAGES, partitioning
    )
    assert table.read_by_day().filter("day IS NOT NULL").isEmpty()
    stream = inbox.deliver(
        messages("a", published="2026-04-01T23:59"),
        messages("b", published="2026-04-02T00:00"),
    )
    start_stream(
        stream.writeStream.foreachBatch(table.append), str(tmp_path / "progress")
    ).awaitTermination()
    second_day = table.read_by_day().filter("day = DATE '2026-04-02'")
    second_day.explain()
    assert re.search(
        r"PartitionFilters: \[isnotnull\(day.*= 2026-04-02", capsys.readouterr().out
    )
    assert (
        collect_sorted_rows(second_day, "data") == [(b"b",)]
        and table.read().count() == 2
    )


def test_ingestion_partitions_by_date_and_leaves_no_extra_files_from_empty_or_replayed_batches(
    inbox, warehouse
):
    inject_failure_after_write(
        load_job("ingest", warehouse), inbox.deliver(messages(make_event("a")))
    )
    job = load_job("ingest", warehouse)
    job.catch_up(inbox.deliver())
    [(ingested_at, ingested_on)] = collect_sorted_rows(
        job.result_by_day(), "ingested_at", "ingested_on"
    )
    assert ingested_on == ingested_at.date()
    [batch_dir] = {
        file.parent
        for file in Path(job.folder.removeprefix("file:")).rglob("*.parquet")
    }
    assert batch_dir.parent.name == f"ingested_on={ingested_on}"
