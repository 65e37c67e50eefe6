"""Jobs that read, validate and reconcile a folder's pending feeds without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.analytics.terminals import with_city_as_of
from cardwarden.loading import bank_feeds
from cardwarden.loading.deliveries import first_deliveries, get_valid_snapshot_rows
from cardwarden.operators.constraints import WELL_FORMED
from cardwarden.operators.frames import union_all
from cardwarden.operators.snapshots import build_version_history
from cardwarden.plans.dataset import (
    FILE_WATERMARK,
    FIRST_PENDING_DAY,
    WATERMARKS,
    SHEET_ROWS,
    SOURCE_WATERMARK,
    TEXT_FILES,
    TRANSACTION_LINES,
    WORKBOOK_FILES,
    Dataset,
)
from cardwarden.quality import reconciliation, screening, validation
from cardwarden.schema import (
    BANK_TABLES,
    BLACKLIST,
    SOURCE_TABLES,
    TERMINALS,
    TRANSACTIONS,
)
from cardwarden.sources.delimited import Dialect
from cardwarden.sources.inbox import LandedFiles
from cardwarden.sources.workbooks import read_sheets, explode_sheet_cells


def plan_file_loads(spark: SparkSession, folder: str) -> DataFrame:
    """List each landed file with its feed, date and load status based on the watermarks."""
    dataset = Dataset(spark, folder)
    files = union_all(
        dataset.read(table).select(F.lit(table.name).alias("source_table"), "file_path")
        for table in (TRANSACTION_LINES, SHEET_ROWS, WORKBOOK_FILES)
    )
    watermarks = {
        series: WATERMARKS[table] for table, series in bank_feeds.FILES.items()
    }
    return reconciliation.classify_files(files.distinct(), watermarks)


def feed_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each feed's stored watermark, its backlog and how much of it is well-formed."""
    dataset = Dataset(spark, folder)
    current_version = dataset.new_warehouse().current()
    feeds = dataset.feeds()
    return union_all(
        reconciliation.summarize_backlog(feed, current_version.mark(feed.target))
        for feed in feeds
    )


def parse_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every data line into typed columns, keeping the readable fields of malformed lines."""
    records = Dataset(spark, folder).transaction_feed().records()
    return records.selectExpr(
        "file_path",
        "row_no AS line_no",
        "file_date",
        *TRANSACTIONS.columns,
        f"{WELL_FORMED} AS well_formed",
    )


def read_quoted_text_files(
    spark: SparkSession,
    folder: str,
    dialect: Dialect = bank_feeds.QUOTED_TRANSACTION_DIALECT,
) -> DataFrame:
    """Read raw transaction files into untyped records and report unreadable files."""
    files = LandedFiles(Dataset(spark, folder).read(TEXT_FILES))
    records = bank_feeds.transaction_file_feed(files, dialect=dialect).unpacked()
    metadata_cols = "file_path", "row_no AS record_no", "nvl(defect, 'ok') AS status"
    return records.selectExpr(*metadata_cols, *bank_feeds.TRANSACTION_FIELDS)


def read_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cells of each dated workbook's expected sheet and report unreadable files."""
    files = Dataset(spark, folder).read(WORKBOOK_FILES)
    dated_files = union_all(
        series.select(files).withColumn("sheet", F.lit(sheet))
        for series, sheet in bank_feeds.SHEETS.items()
    )
    return explode_sheet_cells(read_sheets(dated_files, F.col("sheet")))


def validate_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return all constraint violations in the pending transaction files."""
    dataset = Dataset(spark, folder)
    records = dataset.waiting_transactions()
    parent_keys = dataset.transaction_parents()
    violations = validation.find_file_violations(records, TRANSACTIONS, parent_keys)
    return violations.withColumnRenamed("row_no", "line_no")


def validate_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all constraint violations in the pending terminal and blacklist files."""
    dataset = Dataset(spark, folder)
    terminal_violations = validation.find_file_violations(
        dataset.waiting_terminals(), TERMINALS
    )
    blacklist_violations = validation.find_file_violations(
        dataset.blacklist_feed().records_after(FILE_WATERMARK), BLACKLIST
    )
    with_sheet_column_names = blacklist_violations.replace(
        bank_feeds.BLACKLIST_SHEET_COLUMNS, subset="column_name"
    )
    return terminal_violations.unionByName(with_sheet_column_names)


def validate_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return all constraint violations in the client, account and card source tables."""
    dataset = Dataset(spark, folder)
    return union_all(
        validation.find_source_violations(dataset.read, source, feed.align_key)
        for source, feed in zip(SOURCE_TABLES, dataset.source_feeds(), strict=True)
    )


def audit_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of each stored table that violate each constraint type."""
    return validation.audit_tables(Dataset(spark, folder).bank().read, BANK_TABLES)


def check_blocked_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Find terminals that a pending snapshot would delete but stored transactions reference."""
    dataset = Dataset(spark, folder)
    feed = dataset.terminal_feed()
    return validation.find_blocked_terminal_deletes(
        feed.unpacked(FIRST_PENDING_DAY),
        feed.days(FIRST_PENDING_DAY),
        dataset.read(TERMINALS),
        dataset.read(TRANSACTIONS),
    )


def source_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the next load's source inserts, updates, timestamp-only changes and deletes."""
    dataset = Dataset(spark, folder)
    return union_all(
        reconciliation.find_pending_changes(
            feed, dataset.read(feed.target), SOURCE_WATERMARK
        )
        for feed in dataset.source_feeds()
    )


def reconcile_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Find drift between sources and dimensions that an incremental load will not repair."""
    dataset = Dataset(spark, folder)
    return union_all(
        reconciliation.find_untracked_drift(
            feed, dataset.read(feed.target), SOURCE_WATERMARK
        )
        for feed in dataset.source_feeds()
    )


def reconcile_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals for each pending day of transaction files."""
    dataset = Dataset(spark, folder)
    feed = dataset.transaction_feed()
    paths = feed.inbox.paths(feed.series).where(F.col("file_date") >= FIRST_PENDING_DAY)
    records = feed.records_after(FILE_WATERMARK)
    return reconciliation.compute_control_totals(
        paths, records, dataset.read(TRANSACTIONS)
    )


def resent_transaction_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending lines that conflict with the first record for the same transaction id."""
    dataset = Dataset(spark, folder)
    return reconciliation.find_ignored_corrections(
        dataset.waiting_transactions(), dataset.read(TRANSACTIONS)
    )


def terminal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build SCD Type 2 history from the pending terminal snapshots."""
    feed = Dataset(spark, folder).terminal_feed()
    snapshots = get_valid_snapshot_rows(feed.records_after(FILE_WATERMARK), TERMINALS)
    return build_version_history(snapshots, TERMINALS, feed.days_after(FILE_WATERMARK))


def terminal_city_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each new pending transaction to its terminal's city as of the transaction date."""
    dataset = Dataset(spark, folder)
    new_records = first_deliveries(
        dataset.waiting_transactions(), dataset.read(TRANSACTIONS), TRANSACTIONS
    )
    snapshots = get_valid_snapshot_rows(dataset.waiting_terminals(), TERMINALS)
    transactions = new_records.select("trans_id", "trans_date", "terminal")
    return with_city_as_of(transactions, snapshots, dataset.read(TERMINALS))


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw field of the pending transaction files, per day."""
    raw_records = Dataset(spark, folder).transaction_feed().unpacked(FIRST_PENDING_DAY)
    return screening.profile_fields(raw_records, bank_feeds.TRANSACTION_FIELDS)


def approx_known_id_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Persist a compact summary of the stored transaction ids and screen pending ids against it."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    draft = warehouse.draft()
    screening.refresh_key_summary(draft, TRANSACTIONS)
    draft.publish()
    return screening.screen_keys(
        warehouse.current(), TRANSACTIONS, dataset.waiting_transactions()
    )
