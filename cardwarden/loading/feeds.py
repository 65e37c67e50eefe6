"""Feeds define a warehouse table's source and how its rows are converted to typed records.

A record has the target's columns, its validation errors (``faults``), the raw key
(``key_value``) and, if it came from a file, lineage columns and optionally ``raw_text``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import DAY, change_time, changed_after, timestamp
from cardwarden.operators.constraints import conform_to_schema
from cardwarden.operators.frames import distinct_days
from cardwarden.schema import Table
from cardwarden.sources.dated_files import FileSeries
from cardwarden.sources.inbox import Inbox
from cardwarden.sources.workbooks import records_by_header, records_by_position

Transform = Callable[[DataFrame], DataFrame]

# Columns that identify a record's origin. Sorting by them gives the delivery order.
LINEAGE_COLUMNS = ("file_date", "file_path", "row_no")


class Source(Protocol):
    """A source table: a DataFrame or a ``DatabaseTable``."""

    def where(self, condition: Column) -> DataFrame: ...


@dataclass(frozen=True)
class SourceFeed:
    """A feed that loads a dimension from a source table with ``create_dt`` and ``update_dt`` columns.

    ``columns`` lists the source column names in target order, if the names differ.
    ``align_key`` normalizes a key to the warehouse format. ``clean`` is an optional transform
    applied between extraction and validation; its input uses the target's column names.
    """

    target: Table
    source: Source
    columns: Sequence[str] | None = None
    align_key: Callable[[Column], Column] | None = None
    clean: Transform | None = None

    def rows(self, condition: Column) -> DataFrame:
        """Return the source rows that match a timestamp filter, using the target's column names."""
        columns = self.columns or self.target.columns
        rows = self.source.where(condition).select(*columns, columns[0])
        rows = rows.toDF(*self.target.columns, "key_value")
        if self.align_key:
            rows = rows.withColumn(self.target.key, self.align_key(F.col("key_value")))
        return rows

    def live_keys(self) -> DataFrame:
        return self.rows(F.lit(True)).select(self.target.key)

    def latest_change(self, watermark: datetime) -> datetime | None:
        """Return the source's current maximum change time, or None if it isn't after ``watermark``."""
        latest = (
            self.rows(changed_after(watermark))
            .agg(F.max(change_time()).cast("string"))
            .first()[0]
        )
        return latest and datetime.fromisoformat(latest)

    def records_after(
        self, watermark: datetime, until: datetime | None = None
    ) -> DataFrame:
        """Return rows changed strictly after ``watermark``, with their change time as ``update_dt``."""
        changed_rows = self.rows(changed_after(watermark)).withColumn(
            "update_dt", change_time()
        )
        if until:
            changed_rows = changed_rows.where(F.col("update_dt") <= timestamp(until))
        return _clean_and_conform(changed_rows, self)


@dataclass(frozen=True)
class FileFeed:
    """A feed of dated files: full snapshots for a dimension, or new rows for a fact table.

    ``unpack`` parses the inbox's file contents into rows with the target's column names.
    ``clean`` is an optional transform applied between parsing and validation; it receives raw
    values and must preserve the other columns. With ``update_existing``, a redelivered fact
    overwrites the stored row instead of being ignored.
    """

    target: Table
    series: FileSeries
    inbox: Inbox
    unpack: Transform
    clean: Transform | None = None
    update_existing: bool = False

    def days(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> list[date]:
        """Return the days in the inclusive date range that have a file, even an empty one."""
        days = distinct_days(self.inbox.paths(self.series), "file_date")
        return [day for day in days if start_date <= day <= end_date]

    def days_after(self, watermark: datetime) -> list[date]:
        return self.days(first_day_after_watermark(watermark))

    def unpacked(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Return the parsed rows for a date range, before cleaning and type casting."""
        return self.unpack(self.inbox.read(self.series, start_date, end_date))

    def records(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Return the records for a date range. Snapshot rows are timestamped at midnight of their file date."""
        rows = self.unpacked(start_date, end_date)
        if "key_value" not in rows.columns:
            rows = rows.withColumn("key_value", F.col(self.target.key))
        if self.target.is_dimension:
            snapshot_time = F.expr("CAST(file_date AS TIMESTAMP_NTZ)")
            rows = rows.withColumns(
                {"create_dt": snapshot_time, "update_dt": snapshot_time}
            )
        return _clean_and_conform(rows, self)

    def records_after(self, watermark: datetime) -> DataFrame:
        return self.records(first_day_after_watermark(watermark))


Feed = SourceFeed | FileFeed


def build_workbook_feed(
    target: Table,
    inbox: Inbox,
    name: str,
    sheet: str,
    columns: Sequence[str] | Mapping[str, str],
    clean: Transform | None = None,
) -> FileFeed:
    """Build a feed for workbooks named ``<name>_DDMMYYYY.xlsx``.

    ``columns`` lists the target's columns in sheet order, or maps them to their headers.
    Date cells keep their time of day if the target column is a timestamp.
    """
    timestamp_columns = [
        field.name for field in target.fields if field.type == "timestamp_ntz"
    ]
    parse_records = (
        records_by_header if isinstance(columns, Mapping) else records_by_position
    )

    def parse_workbooks(files: DataFrame) -> DataFrame:
        return parse_records(files, sheet, columns, timestamp_columns)

    return FileFeed(target, FileSeries(name, "xlsx"), inbox, parse_workbooks, clean)


def first_day_after_watermark(watermark: datetime) -> date:
    """Return the first file date still to be loaded after ``watermark``."""
    return watermark.date() + DAY


def _clean_and_conform(rows: DataFrame, feed: Feed) -> DataFrame:
    return conform_to_schema(
        rows.transform(feed.clean) if feed.clean else rows, feed.target.fields
    )
