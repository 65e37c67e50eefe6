"""Access to a folder containing a warehouse export and the landed feeds pending load."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardwarden.bank import BankTables
from cardwarden.loading import bank_feeds
from cardwarden.loading.feeds import (
    Feed,
    FileFeed,
    SourceFeed,
    Transform,
    first_day_after_watermark,
)
from cardwarden.schema import (
    ACCOUNTS,
    BANK_TABLES,
    CARDS,
    CLIENTS,
    SOURCE_CARDS,
    Table,
    plain_fields,
)
from cardwarden.sources.inbox import LandedFiles
from cardwarden.storage.scratch import new_scratch_path
from cardwarden.storage.warehouse import Warehouse

# Load watermarks of the exported warehouse, for source tables and for file feeds.
SOURCE_WATERMARK = datetime(2021, 3, 1, 23)
FILE_WATERMARK = datetime(2021, 3, 1)
WATERMARKS = dict.fromkeys(BANK_TABLES, FILE_WATERMARK)
WATERMARKS |= dict.fromkeys((CLIENTS, ACCOUNTS, CARDS), SOURCE_WATERMARK)
FIRST_PENDING_DAY = first_day_after_watermark(FILE_WATERMARK)

# Sized so that a micro-batch keeps every core busy, but an interruption loses little work.
_BATCH_BYTES_PER_CORE = 2**28

TRANSACTION_LINES = Table(
    "transaction_lines",
    plain_fields(file_path="string", line_no="bigint", line_text="string"),
)
SHEET_ROWS = Table(
    "sheet_rows",
    plain_fields(
        file_path="string",
        row_no="bigint",
        terminal_id="string",
        terminal_type="string",
        terminal_city="string",
        terminal_address="string",
        entry_date="date",
        passport="string",
    ),
)
WORKBOOK_FILES = Table(
    "workbook_files", plain_fields(file_path="string", file_bytes="binary")
)
TEXT_FILES = Table("text_files", WORKBOOK_FILES.fields)


@dataclass(frozen=True)
class Dataset:
    """Read-only tables stored at ``<folder>/<name>.parquet``, each a file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def stream(self, table: Table) -> DataFrame:
        # The streaming file source only accepts a single file via a glob, so wrap the name in one.
        path_glob = re.sub(r"([^/]+)$", r"{\1}", self.path(table))
        batch_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(path_glob)

    def bank(self) -> BankTables:
        return BankTables(self.read)

    def new_warehouse(self) -> Warehouse:
        """Create a warehouse in the shared scratch folder, seeded with the exported tables."""
        return Warehouse.create(
            self.spark,
            new_scratch_path(self.spark, "warehouse"),
            adopt={table: self.path(table) for table in BANK_TABLES},
            marks=WATERMARKS,
        )

    def feeds(self) -> list[Feed]:
        """Return all six feeds in dependency order, parent tables first."""
        file_feeds = [
            self.terminal_feed(),
            self.blacklist_feed(),
            self.transaction_feed(),
        ]
        return [*self.source_feeds(), *file_feeds]

    def raw_feeds(
        self, cleaning: bank_feeds.CleaningTransforms | None = None
    ) -> list[Feed]:
        """Return all six feeds, reading files from raw bytes instead of pre-extracted rows."""
        workbooks, text_files = (
            LandedFiles(self.read(table)) for table in (WORKBOOK_FILES, TEXT_FILES)
        )
        return bank_feeds.raw_file_feeds(self.read, workbooks, text_files, cleaning)

    def source_feeds(
        self, cleaning: bank_feeds.CleaningTransforms | None = None
    ) -> list[SourceFeed]:
        return bank_feeds.source_feeds(self.read, cleaning)

    def terminal_feed(self, clean: Transform | None = None) -> FileFeed:
        return bank_feeds.terminal_sheet_feed(self.read(SHEET_ROWS), clean)

    def blacklist_feed(self) -> FileFeed:
        return bank_feeds.blacklist_sheet_feed(self.read(SHEET_ROWS))

    def transaction_feed(
        self, update_existing: bool = False, clean: Transform | None = None
    ) -> FileFeed:
        lines = LandedFiles(self.read(TRANSACTION_LINES))
        return bank_feeds.transaction_feed(lines, update_existing, clean)

    def waiting_transactions(self) -> DataFrame:
        """Return records from transaction files dated after the watermark."""
        return self.transaction_feed().records_after(FILE_WATERMARK)

    def waiting_terminals(self) -> DataFrame:
        """Return records from terminal snapshots dated after the watermark."""
        return self.terminal_feed().records_after(FILE_WATERMARK)

    def transaction_parents(self) -> dict[str, DataFrame]:
        """Return valid foreign keys for pending transactions: source cards and daily terminals."""
        snapshots = self.terminal_feed().unpacked(FIRST_PENDING_DAY)
        return {
            "card_num": bank_feeds.card_feed(self.read(SOURCE_CARDS)).live_keys(),
            "terminal": snapshots.selectExpr("file_date", "terminal_id AS terminal"),
        }
