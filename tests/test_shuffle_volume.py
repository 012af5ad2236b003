"""Tests that shuffle volume scales with input size, not with the number of candidate pairs or the stored history."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from fractions import Fraction
from pathlib import Path

import pytest

from tests.support import (
    day,
    create_df,
    item,
    order,
    make_responses,
    collect_sorted_rows,
    write_dataset,
)
from tillhouse.incremental.daily import DailyMerge
from tillhouse.operators.set_similarity import find_similar_sets
from tillhouse.plans.build import build_scratch_warehouse
from tillhouse.session import settings
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import LAYER_TABLES


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that runs a job with auto-broadcast disabled and sums the sizes of new shuffle files."""
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]

    def iter_shuffle_file_sizes():
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                yield path, path.stat().st_size

    def measure_shuffle_bytes(job):
        initial_sizes = dict(iter_shuffle_file_sizes())
        observed_sizes = {}
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), ThreadPoolExecutor(1) as pool:
            future = pool.submit(job)
            while wait([future], timeout=0.5).not_done:
                observed_sizes.update(iter_shuffle_file_sizes())
        future.result()
        return sum(
            size
            for path, size in (observed_sizes | dict(iter_shuffle_file_sizes())).items()
            if path not in initial_sizes
        )

    return measure_shuffle_bytes


def random_sets(spark, count, size, items):
    rng = random.Random(1)
    rows = [
        (set_id, item_id)
        for set_id in range(count)
        for item_id in rng.sample(range(items), size)
    ]
    return create_df(spark, "owner bigint, item bigint", rows)


def test_large_set_is_not_shuffled_once_per_candidate_pair(spark, shuffled_bytes):
    members_df = random_sets(spark, count=150, size=300, items=3000)
    assert (
        0
        < shuffled_bytes(
            lambda: collect_sorted_rows(
                find_similar_sets(members_df, Fraction(2, 5), 5, 5)
            )
        )
        / (150 * 300)
        < 400
    )


def test_daily_merge_does_not_shuffle_historical_order_lines(
    spark, shuffled_bytes, zone, tmp_path
):
    rng = random.Random(1)
    baskets = (
        [
            item(product_id, rng.randrange(9999) / 100)
            for product_id in rng.sample(range(500), 8)
        ]
        for _ in range(5000)
    )
    data_dir = write_dataset(
        tmp_path / "input",
        raw_orders=[
            order(order_id, rng.randrange(1000), items=items)
            for order_id, items in enumerate(baskets)
        ],
        raw_products=[
            {"product_id": product_id, "category": f"shelf {product_id % 5}"}
            for product_id in range(500)
        ],
        order_responses=make_responses(
            "carts", ("2026-04-02", [{"id": 7, "userId": 1, "products": [item(1)]}])
        ),
    )
    dataset = Dataset(spark, data_dir)
    job = DailyMerge(
        dataset,
        zone,
        build_scratch_warehouse(dataset, [*LAYER_TABLES["silver"], "streaming_orders"]),
    )
    job.run(day("2026-04-01"))
    assert 0 < shuffled_bytes(lambda: job.run(day("2026-04-02"))) / (5000 * 8) < 20
