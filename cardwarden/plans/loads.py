"""Jobs that load a single feed into a fresh copy of a dataset folder's warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.measures import volume_aggregates
from cardwarden.functions.times import day_of
from cardwarden.loading import bank_feeds
from cardwarden.loading.checks import (
    BatchCheck,
    restrict_delete_check,
    parent_exists_check,
)
from cardwarden.loading.cleaning import repair_transaction_lines, unify_city_spelling
from cardwarden.loading.feeds import Feed, FileFeed
from cardwarden.loading.quarantine import (
    ParentLookups,
    load_facts_with_quarantine,
    reprocess_quarantined_lines,
)
from cardwarden.loading.strict import load_feed, load_pending_days
from cardwarden.plans.dataset import FIRST_PENDING_DAY, WORKBOOK_FILES, Dataset
from cardwarden.schema import (
    SOURCE_ACCOUNTS,
    SOURCE_CARDS,
    SOURCE_CLIENTS,
    TRANSACTIONS,
)
from cardwarden.sources.inbox import LandedFiles
from cardwarden.storage.maintenance import compact

WORKBOOK_DAY = date(2021, 3, 9)

_TERMINAL_DELETE_CHECKS = [restrict_delete_check(TRANSACTIONS, "terminal")]
_LINE_OUTCOME_COLUMNS = (
    "file_path",
    "row_no AS line_no",
    "key_value AS trans_id",
    "outcome",
)


def load_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Apply source inserts, updates and deletes to the client dimension and return it."""
    dataset = Dataset(spark, folder)
    return _load_feed_and_read(
        dataset, bank_feeds.client_feed(dataset.read(SOURCE_CLIENTS))
    )


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the account dimension; referenced clients must exist in the source."""
    dataset = Dataset(spark, folder)
    client_keys = dataset.read(SOURCE_CLIENTS).selectExpr("client_id AS client")
    feed = bank_feeds.account_feed(dataset.read(SOURCE_ACCOUNTS))
    return _load_feed_and_read(
        dataset, feed, checks=[parent_exists_check("client", client_keys)]
    )


def load_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the card dimension; referenced accounts must exist in the source."""
    dataset = Dataset(spark, folder)
    account_keys = dataset.read(SOURCE_ACCOUNTS).selectExpr("account AS account_num")
    feed = bank_feeds.card_feed(dataset.read(SOURCE_CARDS))
    return _load_feed_and_read(
        dataset, feed, checks=[parent_exists_check("account_num", account_keys)]
    )


def load_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending snapshots until one is rejected and return the terminal dimension."""
    dataset = Dataset(spark, folder)
    return _load_pending_days_and_read(
        dataset, dataset.terminal_feed(), _TERMINAL_DELETE_CHECKS
    )


def load_terminals_with_cleaning(
    spark: SparkSession, folder: str, day: date = FIRST_PENDING_DAY
) -> DataFrame:
    """Load one snapshot with normalized city names and return the terminal dimension."""
    dataset = Dataset(spark, folder)
    feed = dataset.terminal_feed(clean=unify_city_spelling)
    return _load_feed_and_read(dataset, feed, day, _TERMINAL_DELETE_CHECKS)


def load_terminal_workbooks(
    spark: SparkSession, folder: str, day: date = WORKBOOK_DAY
) -> DataFrame:
    """Load one day's branch workbooks as a single snapshot and return the terminal dimension."""
    dataset = Dataset(spark, folder)
    feed = bank_feeds.terminal_workbook_feed(LandedFiles(dataset.read(WORKBOOK_FILES)))
    return _load_feed_and_read(dataset, feed, day, _TERMINAL_DELETE_CHECKS)


def load_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending files until a day's batch is rejected and return the blacklist."""
    dataset = Dataset(spark, folder)
    return _load_pending_days_and_read(dataset, dataset.blacklist_feed())


def load_blacklist_workbooks(
    spark: SparkSession, folder: str, day: date = WORKBOOK_DAY
) -> DataFrame:
    """Insert new passports from one day's branch workbooks and return the blacklist."""
    dataset = Dataset(spark, folder)
    feed = bank_feeds.blacklist_workbook_feed(LandedFiles(dataset.read(WORKBOOK_FILES)))
    return _load_feed_and_read(dataset, feed, day)


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending files, keeping the first version of each ID, and return the inserted rows."""
    inserted_df = _merge_transactions(Dataset(spark, folder), update_existing=False)
    return inserted_df.select(*TRANSACTIONS.columns, "file_date")


def upsert_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert pending files and return the latest version of each delivered ID with its ``action``."""
    upserted_df = _merge_transactions(Dataset(spark, folder), update_existing=True)
    return upserted_df.select(*TRANSACTIONS.columns, "action")


def load_transactions_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load all pending transaction files, quarantine invalid lines and return each line's outcome."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    outcomes_df = load_facts_with_quarantine(
        warehouse, dataset.transaction_feed(), _build_parent_lookups(dataset)
    )
    return outcomes_df.selectExpr(*_LINE_OUTCOME_COLUMNS)


def reprocess_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run a load, then repair and retry its quarantined lines and return their outcomes."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    parent_lookups = _build_parent_lookups(dataset)
    load_facts_with_quarantine(warehouse, dataset.transaction_feed(), parent_lookups)
    repair_feed = dataset.transaction_feed(clean=repair_transaction_lines)
    value_exprs = [
        f"IF(outcome = 'inserted', {name}, NULL) AS {name}"
        for name in ("trans_date", "amt", "card_num", "terminal")
    ]
    return reprocess_quarantined_lines(
        warehouse, repair_feed, parent_lookups
    ).selectExpr(*_LINE_OUTCOME_COLUMNS, *value_exprs)


def compact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Compact transactions into daily partitions and return control totals of the written data."""
    warehouse = Dataset(spark, folder).new_warehouse()
    compact(warehouse, TRANSACTIONS)
    grouped_by_day = warehouse.read(TRANSACTIONS).groupBy(
        day_of("trans_date").alias("trans_day")
    )
    return grouped_by_day.agg(*volume_aggregates())


def _load_feed_and_read(
    dataset: Dataset,
    feed: Feed,
    day: date | None = None,
    checks: Sequence[BatchCheck] = (),
) -> DataFrame:
    warehouse = dataset.new_warehouse()
    load_feed(warehouse, feed, day, checks)
    return warehouse.read(feed.target)


def _load_pending_days_and_read(
    dataset: Dataset, feed: FileFeed, checks: Sequence[BatchCheck] = ()
) -> DataFrame:
    warehouse = dataset.new_warehouse()
    load_pending_days(warehouse, feed, checks)
    return warehouse.read(feed.target)


def _merge_transactions(dataset: Dataset, update_existing: bool) -> DataFrame:
    checks = [
        parent_exists_check(column, keys)
        for column, keys in dataset.transaction_parents().items()
    ]
    load_result = load_pending_days(
        dataset.new_warehouse(), dataset.transaction_feed(update_existing), checks
    )
    return load_result.facts_taken(TRANSACTIONS)


def _build_parent_lookups(dataset: Dataset) -> ParentLookups:
    parent_keys = dataset.transaction_parents()
    return {
        "unknown_card": ("card_num", parent_keys["card_num"]),
        "unknown_terminal": ("terminal", parent_keys["terminal"]),
    }
