"""Command-line interface with one subcommand per job, for schedulers and operators.

The exit status is 0 on success and 1 if a job fails or a data quality check reports an error.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from tillhouse.catalog import discover_queries
from tillhouse.incremental.compaction import compact_stream_orders
from tillhouse.incremental.daily import DailyMerge
from tillhouse.ingest.bronze import BronzeHistory, load_bronze
from tillhouse.ingest.entities import ENTITIES
from tillhouse.ingest.extract import extract_all
from tillhouse.periods import or_today
from tillhouse.plans.build import MODEL_INPUTS, build_models, open_warehouse
from tillhouse.plans.daily import DailyBatch
from tillhouse.plans.erasure import erase_inactive_customers
from tillhouse.quality.rejects import quarantine_rejects
from tillhouse.quality.suite import run_suite
from tillhouse.session import build_session
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import find_unreferenced_dirs
from tillhouse.sources.warehouse import LAYER_TABLES, Warehouse
from tillhouse.streaming.ingestion import LandedOrderStream, OrderIngestion
from tillhouse.streaming.messages import read_messages
from tillhouse.streaming.registry import JOB_NAMES, load_job
from tillhouse.streaming.replay import DeadLetterReplay

Command = Callable[[SparkSession, argparse.Namespace], bool]

_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder of the input tables, each as <name>.parquet",
    },
    "--landing": {"required": True, "help": "root folder of the landing zone"},
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--messages": {
        "required": True,
        "help": "folder in which Parquet files of order messages arrive",
    },
    "--tables": {
        "required": True,
        "help": "folder in which the job keeps its own tables",
    },
    "--job": {"choices": JOB_NAMES, "default": "ingest", "help": "default: ingest"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD; default: today in UTC",
    },
    "--cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "ISO 8601; UTC unless it has an offset",
    },
    "--select": {
        "nargs": "+",
        "choices": MODEL_INPUTS,
        "default": list(MODEL_INPUTS),
        "metavar": "MODEL",
    },
    "--every": {"help": 'keep running, with a batch per interval such as "1 minute"'},
    "--output": {
        "help": "new folder to write the result to as Parquet; default: show its first rows"
    },
    "root": {"help": "a warehouse, or a folder in which jobs keep their own tables"},
    "name": {"choices": discover_queries(), "metavar": "NAME"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the subcommand given in ``argv`` and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return 0 if args.command(build_session(), args) else 1


def _extract(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Extract a run date's orders, products and customers to the landing zone as JSON."""
    extract_all(
        Dataset(spark, args.data),
        ENTITIES,
        LandingZone(spark, args.landing),
        [or_today(args.run_date)],
    )
    return True


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Overwrite the bronze tables with a run date's landed records."""
    load_bronze(
        LandingZone(spark, args.landing), _warehouse(spark, args), args.run_date
    )
    return True


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build the silver views and gold tables as of the run date."""
    build_models(_warehouse(spark, args), args.select, as_of=args.run_date)
    return True


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run all data quality checks."""
    return run_suite(_warehouse(spark, args)).passed


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Write the bronze rows rejected by staging to silver tables, with the rejection reason."""
    quarantine_rejects(_warehouse(spark, args))
    return True


def _daily(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Extract, load, build and check a run date, or resume its interrupted run."""
    job = DailyBatch(
        Dataset(spark, args.data),
        LandingZone(spark, args.landing),
        _warehouse(spark, args),
    )
    return job.run(args.run_date).passed


def _merge(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Extract a run date, merge it into the warehouse's incremental tables, refresh gold and run all checks."""
    landing_zone = LandingZone(spark, args.landing, compression="gzip")
    job = DailyMerge(Dataset(spark, args.data), landing_zone, _warehouse(spark, args))
    return job.run(args.run_date).passed


def _erase(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Erase customers inactive since the cutoff and print the stale directories that still need deleting."""
    cutoff = args.cutoff.replace(tzinfo=args.cutoff.tzinfo or timezone.utc)
    for directory in erase_inactive_customers(
        _warehouse(spark, args), cutoff
    ).folders_to_delete:
        print(directory)
    return True


def _backfill(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Overwrite one run date of the bronze order history with that date's landed orders."""
    BronzeHistory(spark, f"{args.tables}/order_history").load(
        LandingZone(spark, args.landing), args.run_date
    )
    return True


def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a streaming job on pending order messages, resuming from its checkpoint."""
    job = load_job(args.job, _warehouse(spark, args))
    job.start(read_messages(spark, args.messages), args.every).awaitTermination()
    return True


def _replay(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Append repairable dead-letter messages to the bronze stream table exactly once."""
    DeadLetterReplay(OrderIngestion(_warehouse(spark, args))).replay()
    return True


def _ingest_new_files(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Append each newly landed order file to a table exactly once."""
    stream = LandedOrderStream(
        LandingZone(spark, args.landing), f"{args.tables}/landed_orders"
    )
    stream.start(args.every).awaitTermination()
    return True


def _compact(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Write a deduplicated copy of the bronze stream table, partitioned by event date."""
    compact_stream_orders(
        _warehouse(spark, args).table("streaming_orders"), f"{args.tables}/order_events"
    )
    return True


def _list_unused_versions(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Print the directories of superseded table versions, which are safe to delete while no job is running."""
    for directory in find_unreferenced_dirs(spark, args.root):
        print(directory)
    return True


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a predefined query on a directory of input tables."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return True


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "extract": (_extract, ["--data", "--landing", "--run-date"]),
    "load": (_load, ["--landing", "--warehouse", "--run-date"]),
    "build": (_build, ["--warehouse", "--run-date", "--select"]),
    "check": (_check, ["--warehouse"]),
    "quarantine": (_quarantine, ["--warehouse"]),
    "daily": (_daily, ["--data", "--landing", "--warehouse", "--run-date"]),
    "merge": (_merge, ["--data", "--landing", "--warehouse", "--run-date"]),
    "erase": (_erase, ["--warehouse", "--cutoff"]),
    "backfill": (_backfill, ["--landing", "--tables", "--run-date"]),
    "stream": (_stream, ["--job", "--messages", "--warehouse", "--every"]),
    "replay": (_replay, ["--warehouse"]),
    "follow": (_ingest_new_files, ["--landing", "--tables", "--every"]),
    "compact": (_compact, ["--warehouse", "--tables"]),
    "unused": (_list_unused_versions, ["root"]),
    "query": (_query, ["name", "--data", "--output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if "--warehouse" in options:
            for layer in LAYER_TABLES:
                subparser.add_argument(
                    f"--{layer}",
                    default=layer,
                    metavar="NAMESPACE",
                    help=f"default: {layer}",
                )
    return parser


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return open_warehouse(
        spark, args.warehouse, {layer: getattr(args, layer) for layer in LAYER_TABLES}
    )
