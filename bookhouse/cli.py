"""Command-line interface. Exits with 1 if a quality gate fails, so a scheduler or release can stop."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from bookhouse.analytics.delivered import summarise_booking_types
from bookhouse.ingest.loader import load_new_files
from bookhouse.ingest.routing import NullIds
from bookhouse.jobs import JOBS, STREAMS, get_job_description
from bookhouse.maintenance.rollback import roll_back_loads
from bookhouse.plans.elt import run_elt
from bookhouse.plans.models import build_models
from bookhouse.plans.publishing import (
    publish_if_gates_pass,
    refresh_mart_with_quarantine,
)
from bookhouse.quality.gates import GateFailed, enforce_staging_gates
from bookhouse.sources.drop_folder import DropFolder
from bookhouse.sources.snapshot import LiveSnapshot
from bookhouse.storage.warehouse import Warehouse
from bookhouse.streaming.ingest import watch_folder

_OPTIONS = {
    "folder": {"help": "the drop folder"},
    "warehouse": {"help": "the warehouse location"},
    "prefix": {"default": "", "help": "put before the layers' names in the catalog"},
    "null-ids": {
        "choices": [policy.value for policy in NullIds],
        "default": NullIds.FIRST_INVALID.value,
        "help": "which of a file's records without an id are invalid",
    },
    "all-columns": {
        "action": "store_true",
        "help": "a Parquet file that lacks a column is broken",
    },
    "incremental": {
        "action": "store_true",
        "help": "patch staging and the mart; do not rebuild",
    },
    "quarantine": {
        "action": "store_true",
        "help": "first restage without the rows that block",
    },
    "layer": {"help": "build only the models of this layer"},
    "poll": {"action": "store_true", "help": "keep running and look every 30 minutes"},
    "start": {
        "type": datetime.fromisoformat,
        "help": "the first load time to withdraw, in UTC",
    },
    "end": {
        "type": datetime.fromisoformat,
        "help": "the first load time after it to keep",
    },
    "name": {"choices": list(JOBS), "metavar": "JOB", "help": "see below"},
    "stream": {"choices": list(STREAMS), "metavar": "STREAM", "help": "see below"},
    "snapshot": {"help": "the folder of an exported snapshot, in place of --warehouse"},
    "output": {
        "help": "a new folder for the whole result as Parquet; without it, print some rows"
    },
    "show": {"type": int, "default": 100, "help": "how many lines to print"},
}


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    warehouse.setup()
    return warehouse


def _folder(spark: SparkSession, args: argparse.Namespace) -> DropFolder:
    return DropFolder(spark, args.folder, all_columns=args.all_columns)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new files, rebuild staging, run both quality gates and publish the mart."""
    folder = _folder(spark, args)
    warehouse = _warehouse(spark, args)
    run_elt(spark, folder, warehouse, NullIds(args.null_ids), args.incremental)


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the layers, raw tables and ledger if they do not exist."""
    warehouse = _warehouse(spark, args)
    if args.incremental:
        warehouse.expect_patches()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the folder's new files into the raw tables."""
    load_new_files(
        _folder(spark, args), _warehouse(spark, args), NullIds(args.null_ids)
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the folder's files as a stream."""
    folder = _folder(spark, args)
    warehouse = _warehouse(spark, args)
    watch_folder(
        folder, warehouse, args.poll, NullIds(args.null_ids)
    ).awaitTermination()


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the staging and mart models without running the quality gates."""
    build_models(_warehouse(spark, args), layer=args.layer)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run both quality gates on the stored staging table."""
    enforce_staging_gates(_warehouse(spark, args).staging.read())


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run both quality gates on the stored staging table, and publish the mart if they pass."""
    warehouse = _warehouse(spark, args)
    if args.quarantine:
        refresh_mart_with_quarantine(warehouse, warehouse.bookings.read())
    else:
        publish_if_gates_pass(warehouse)


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a time range of loads from staging; the next full rebuild restores them."""
    warehouse = _warehouse(spark, args)
    result = roll_back_loads(
        warehouse.staging, warehouse.bookings.read(), args.start, args.end
    )
    result.groupBy("action").count().show()


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named streaming query on the raw tables."""
    STREAMS[args.stream](_warehouse(spark, args), args.poll).awaitTermination()


def _summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the booking types and the attraction count of the folder's JSON files."""
    type_counts = summarise_booking_types(DropFolder(spark, args.folder))
    type_counts.orderBy("n_records", ascending=False).show(args.show, truncate=False)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the folder's Parquet files with a full scan and print any errors."""
    check_results = _folder(spark, args).check_parquet_files()
    check_results.select("path", "problem").dropna().show(args.show, truncate=False)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named job on a warehouse or an exported snapshot without modifying the source."""
    if bool(args.snapshot) == bool(args.warehouse):
        raise SystemExit("Give either --warehouse or --snapshot.")
    folder = DropFolder(spark, args.folder) if args.folder else None
    source = args.snapshot or LiveSnapshot(Warehouse(spark, args.warehouse), folder)
    result = JOBS[args.name](spark, source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show)


# Maps each command to its handler, required options and optional options.
_COMMANDS = {
    "run": (
        _run,
        ["folder", "warehouse"],
        ["prefix", "null-ids", "all-columns", "incremental"],
    ),
    "setup": (_setup, ["warehouse"], ["prefix", "incremental"]),
    "load": (_load, ["folder", "warehouse"], ["prefix", "null-ids", "all-columns"]),
    "watch": (
        _watch,
        ["folder", "warehouse"],
        ["prefix", "null-ids", "all-columns", "poll"],
    ),
    "build": (_build, ["warehouse"], ["prefix", "layer"]),
    "check": (_check, ["warehouse"], ["prefix"]),
    "publish": (_publish, ["warehouse"], ["prefix", "quarantine"]),
    "rollback": (_rollback, ["warehouse", "start", "end"], ["prefix"]),
    "follow": (_follow, ["warehouse", "stream"], ["prefix", "poll"]),
    "summary": (_summary, ["folder"], ["show"]),
    "verify": (_verify, ["folder"], ["all-columns", "show"]),
    "job": (_run_job, ["name"], ["warehouse", "folder", "snapshot", "output", "show"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bookhouse")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in [*required, *optional]:
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    for name, choices in (("job", JOBS), ("follow", STREAMS)):
        subparser = subparsers.choices[name]
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.epilog = "\n".join(
            f"{choice:28}{get_job_description(job)}" for choice, job in choices.items()
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bookhouse").setLevel(logging.INFO)
    try:
        args.action(SparkSession.builder.appName("bookhouse").getOrCreate(), args)
    except GateFailed:
        return 1
    return 0
