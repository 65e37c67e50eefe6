"""Definitions of the bank's six data feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.text import card_key
from cardwarden.loading.feeds import (
    LINEAGE_COLUMNS,
    Feed,
    FileFeed,
    Source,
    SourceFeed,
    Transform,
    build_workbook_feed,
)
from cardwarden.schema import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    SOURCE_ACCOUNTS,
    SOURCE_CARDS,
    SOURCE_CLIENTS,
    TERMINALS,
    TRANSACTIONS,
    Table,
)
from cardwarden.sources.database import Database, DatabaseTable
from cardwarden.sources.dated_files import FileSeries
from cardwarden.sources.delimited import Dialect, split_lines
from cardwarden.sources.inbox import (
    Inbox,
    LandedFiles,
    FileListing,
    TextFolderInbox,
    TextRecordInbox,
    BinaryFolderInbox,
)

# Caller-supplied cleaning transforms, keyed by the feed's target warehouse table.
CleaningTransforms = Mapping[Table, Transform]

# Source formats: file names, sheet names, headers, field order and database tables.
TRANSACTION_FILES = FileSeries("transactions", "txt")
TERMINAL_FILES = FileSeries("terminals", "xlsx")
BLACKLIST_FILES = FileSeries("passport_blacklist", "xlsx")
FILES = {
    TRANSACTIONS: TRANSACTION_FILES,
    TERMINALS: TERMINAL_FILES,
    BLACKLIST: BLACKLIST_FILES,
}
SHEETS = {TERMINAL_FILES: "terminals", BLACKLIST_FILES: "blacklist"}
TRANSACTION_DIALECT = Dialect(";")
QUOTED_TRANSACTION_DIALECT = replace(TRANSACTION_DIALECT, quoted=True)
TRANSACTION_FIELDS = (
    "trans_id",
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)
TERMINAL_FIELDS = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")
BLACKLIST_HEADERS = {"passport_num": "passport", "entry_dt": "date"}
DATABASE_TABLES = {
    SOURCE_CLIENTS: "clients",
    SOURCE_ACCOUNTS: "accounts",
    SOURCE_CARDS: "cards",
}
DATABASE_SCHEMA = "info"

# Maps each blacklist column to its name in a table of already parsed sheet rows.
BLACKLIST_SHEET_COLUMNS = {"passport_num": "passport", "entry_dt": "entry_date"}


def client_feed(source: Source, clean: Transform | None = None) -> SourceFeed:
    return SourceFeed(CLIENTS, source, clean=clean)


def account_feed(source: Source, clean: Transform | None = None) -> SourceFeed:
    return SourceFeed(ACCOUNTS, source, SOURCE_ACCOUNTS.columns, clean=clean)


def card_feed(source: Source, clean: Transform | None = None) -> SourceFeed:
    return SourceFeed(
        CARDS, source, SOURCE_CARDS.columns, align_key=card_key, clean=clean
    )


def source_feeds(
    read_source: Callable[[Table], Source], cleaning: CleaningTransforms | None = None
) -> list[SourceFeed]:
    """Build the client, account and card feeds, reading each source table with ``read_source``."""
    transforms = cleaning or {}
    return [
        client_feed(read_source(SOURCE_CLIENTS), transforms.get(CLIENTS)),
        account_feed(read_source(SOURCE_ACCOUNTS), transforms.get(ACCOUNTS)),
        card_feed(read_source(SOURCE_CARDS), transforms.get(CARDS)),
    ]


def transaction_feed(
    line_inbox: Inbox,
    update_existing: bool = False,
    clean: Transform | None = None,
    dialect: Dialect = TRANSACTION_DIALECT,
) -> FileFeed:
    parse = partial(split_lines, columns=TRANSACTION_FIELDS, dialect=dialect)
    normalize = partial(_clean_and_normalize_card_keys, clean=clean)
    return FileFeed(
        TRANSACTIONS, TRANSACTION_FILES, line_inbox, parse, normalize, update_existing
    )


def transaction_file_feed(
    file_inbox: Inbox,
    clean: Transform | None = None,
    dialect: Dialect = QUOTED_TRANSACTION_DIALECT,
) -> FileFeed:
    """Build the transaction feed from whole files, as required when fields may be quoted."""
    return transaction_feed(
        TextRecordInbox(file_inbox, dialect), clean=clean, dialect=dialect
    )


def transaction_workbook_feed(
    workbooks: Inbox,
    name: str,
    sheet: str,
    columns: Sequence[str],
    clean: Transform | None = None,
) -> FileFeed:
    """Build a feed for transactions delivered as workbooks; see ``build_workbook_feed``."""
    normalize = partial(_clean_and_normalize_card_keys, clean=clean)
    return build_workbook_feed(TRANSACTIONS, workbooks, name, sheet, columns, normalize)


def terminal_workbook_feed(
    workbooks: Inbox, clean: Transform | None = None
) -> FileFeed:
    name = TERMINAL_FILES.feed
    sheet = SHEETS[TERMINAL_FILES]
    return build_workbook_feed(
        TERMINALS, workbooks, name, sheet, TERMINAL_FIELDS, clean
    )


def blacklist_workbook_feed(
    workbooks: Inbox, clean: Transform | None = None
) -> FileFeed:
    name = BLACKLIST_FILES.feed
    sheet = SHEETS[BLACKLIST_FILES]
    return build_workbook_feed(
        BLACKLIST, workbooks, name, sheet, BLACKLIST_HEADERS, clean
    )


def terminal_sheet_feed(
    sheet_df: DataFrame, clean: Transform | None = None
) -> FileFeed:
    """Build the terminal feed from a DataFrame of already parsed sheet rows."""
    select_columns = partial(
        _select_renamed, columns={name: name for name in TERMINAL_FIELDS}
    )
    return FileFeed(
        TERMINALS, TERMINAL_FILES, LandedFiles(sheet_df), select_columns, clean
    )


def blacklist_sheet_feed(
    sheet_df: DataFrame, clean: Transform | None = None
) -> FileFeed:
    """Build the blacklist feed from a DataFrame of already parsed sheet rows."""
    select_columns = partial(_select_renamed, columns=BLACKLIST_SHEET_COLUMNS)
    return FileFeed(
        BLACKLIST, BLACKLIST_FILES, LandedFiles(sheet_df), select_columns, clean
    )


def live_feeds(
    spark: SparkSession,
    database: Database,
    inbox_dir: str,
    schema: str = DATABASE_SCHEMA,
    cleaning: CleaningTransforms | None = None,
    quoted: bool = False,
    listing: FileListing | None = None,
) -> list[Feed]:
    """Build all six feeds, in dependency order, from the source database and an inbox directory.

    Set ``quoted`` if transaction files may contain quoted fields. If a ``listing`` of the inbox
    is given, it is shared across all feeds and dates, so files that arrive later are not seen.
    """

    def get_database_table(table: Table) -> DatabaseTable:
        return DatabaseTable(spark, database, f"{schema}.{DATABASE_TABLES[table]}")

    transforms = cleaning or {}
    file_inbox = BinaryFolderInbox(spark, inbox_dir, listing)
    *feeds, transactions = raw_file_feeds(
        get_database_table, file_inbox, file_inbox, transforms
    )
    if not quoted:
        line_inbox = TextFolderInbox(spark, inbox_dir, listing)
        transactions = transaction_feed(line_inbox, clean=transforms.get(TRANSACTIONS))
    return [*feeds, transactions]


def raw_file_feeds(
    read_source: Callable[[Table], Source],
    workbooks: Inbox,
    text_files: Inbox,
    cleaning: CleaningTransforms | None = None,
) -> list[Feed]:
    """Build all six feeds, in dependency order, from source tables and raw file contents."""
    transforms = cleaning or {}
    return [
        *source_feeds(read_source, transforms),
        terminal_workbook_feed(workbooks, transforms.get(TERMINALS)),
        blacklist_workbook_feed(workbooks, transforms.get(BLACKLIST)),
        transaction_file_feed(text_files, transforms.get(TRANSACTIONS)),
    ]


def _clean_and_normalize_card_keys(
    transactions: DataFrame, clean: Transform | None
) -> DataFrame:
    cleaned_df = transactions.transform(clean) if clean else transactions
    return cleaned_df.withColumn("card_num", card_key("card_num"))


def _select_renamed(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    return rows.selectExpr(
        *LINEAGE_COLUMNS, *(f"{old} AS {new}" for new, old in columns.items())
    )
