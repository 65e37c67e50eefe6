"""Command-line interface for launching the daily run from any scheduler."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from cardwarden.daily import parse_dates, run_days
from cardwarden.loading.bank_feeds import DATABASE_SCHEMA, FILES, live_feeds
from cardwarden.loading.checks import violation_counts
from cardwarden.quality.reconciliation import classify_files
from cardwarden.schema import BLACKLIST, TRANSACTIONS
from cardwarden.session import build_session
from cardwarden.sources.database import Database
from cardwarden.sources.inbox import FileListing
from cardwarden.storage.maintenance import compact, find_unreferenced_paths
from cardwarden.storage.warehouse import Warehouse

# Read the password from the environment, since CLI arguments are visible to other users on the host.
PASSWORD_ENV_VAR = "CARDWARDEN_DB_PASSWORD"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a load was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardwarden").setLevel(logging.INFO)
    return options.action(
        Warehouse(spark or build_session(), options.warehouse), options
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "cardwarden", description="Load a card warehouse and report fraud."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[Warehouse, Namespace], int]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument("warehouse", help="the warehouse's root folder")
        subparser.set_defaults(action=action)
        return subparser

    add_command("init", _cmd_init)
    run_parser = add_command("run", _cmd_run)
    run_parser.add_argument(
        "--inbox", required=True, help="the folder that files are delivered to"
    )
    run_parser.add_argument("--jdbc-url", required=True, help="the source database")
    run_parser.add_argument(
        "--user", help=f"its user; the password is read from {PASSWORD_ENV_VAR}"
    )
    run_parser.add_argument(
        "--schema", default=DATABASE_SCHEMA, help="the schema of the source tables"
    )
    run_parser.add_argument(
        "--connections", type=int, default=8, help="parallel readers for each table"
    )
    run_parser.add_argument(
        "--quoted", action="store_true", help="transaction fields may be in quotes"
    )
    run_parser.add_argument(
        "--dates",
        type=_parse_dates_arg,
        help="comma-separated YYYYMMDD dates; default today",
    )
    run_parser.add_argument(
        "--run-id", help="a name under which a stopped run can be resumed"
    )
    files_parser = add_command("files", _files)
    files_parser.add_argument(
        "--inbox", required=True, help="the folder that files are delivered to"
    )
    add_command("compact", _cmd_compact)
    unused_parser = add_command("unused", _cmd_unused)
    unused_parser.add_argument(
        "--keep", type=int, default=10, help="how many versions stay readable"
    )
    return parser


def _parse_dates_arg(text: str) -> list[date]:
    try:
        return parse_dates(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _cmd_init(warehouse: Warehouse, _: Namespace) -> int:
    """Create an empty warehouse."""
    Warehouse.create(warehouse.spark, warehouse.root)
    return 0


def _cmd_run(warehouse: Warehouse, options: Namespace) -> int:
    """Load the six feeds and write the fraud report, for each date."""
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    jdbc_properties = {name: value for name, value in credentials.items() if value}
    database = Database(options.jdbc_url, jdbc_properties, options.connections)
    spark, inbox = warehouse.spark, options.inbox
    feeds = live_feeds(
        spark,
        database,
        inbox,
        options.schema,
        quoted=options.quoted,
        listing=FileListing(spark, inbox),
    )
    results = run_days(warehouse, feeds, options.dates or parse_dates(), options.run_id)
    if not results[-1].refused:
        return 0
    violations_df = violation_counts(results[-1].version)
    violations_df.orderBy(violations_df.columns).show(200, truncate=False)
    return 1


def _files(warehouse: Warehouse, options: Namespace) -> int:
    """List the inbox's files as due, stray or skipped; skipped ones can be archived."""
    version = warehouse.current()
    watermarks = {series: version.mark(table) for table, series in FILES.items()}
    files_df = classify_files(
        FileListing(warehouse.spark, options.inbox).paths, watermarks
    )
    for row in files_df.orderBy("status", "file_date", "file_path").toLocalIterator():
        print(row.status, row.file_path)
    return 0


def _cmd_compact(warehouse: Warehouse, _: Namespace) -> int:
    """Compact the fact tables' small folders and apply their pending corrections."""
    for table in (BLACKLIST, TRANSACTIONS):
        print(f"{table.name}: {compact(warehouse, table)} folders written")
    return 0


def _cmd_unused(warehouse: Warehouse, options: Namespace) -> int:
    """List the folders and manifests that no recent version needs."""
    for path in find_unreferenced_paths(warehouse, options.keep):
        print(path)
    return 0
