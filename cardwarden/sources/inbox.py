"""List and read delivered files from a folder tree or a landing table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cardwarden.operators.joins import lookup_join
from cardwarden.sources.dated_files import FileSeries
from cardwarden.sources.delimited import Dialect, split_into_records
from cardwarden.storage.scratch import materialize

Reader = DataFrameReader | DataStreamReader


class Inbox(Protocol):
    def paths(self, series: FileSeries) -> DataFrame:
        """Return ``file_path`` and ``file_date`` of the series' files, possibly with duplicates."""

    def read(self, series: FileSeries, start: date, end: date) -> DataFrame:
        """Read the series' files in a date range, including ``file_path`` and ``file_date``."""


@dataclass(frozen=True)
class LandedFiles:
    """A landing table of file contents (lines, sheet rows or bytes) with a ``file_path`` column."""

    contents: DataFrame

    def paths(self, series: FileSeries) -> DataFrame:
        return series.select(self.contents.select("file_path").distinct())

    def read(self, series: FileSeries, start: date, end: date) -> DataFrame:
        return series.select(self.contents, start, end)


class FileListing:
    """A point-in-time listing of a folder tree. Creating it does not open any files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._files = self._reader().format("binaryFile").load(folder)

    @cached_property
    def paths(self) -> DataFrame:
        """The ``file_path`` of every file, including empty files, which scans skip."""
        paths = [path.replace(":///", ":/", 1) for path in self._files.inputFiles()]
        return self._spark.createDataFrame(
            pa.table({"file_path": pa.array(paths, pa.string())})
        )

    @property
    def empty_files(self) -> DataFrame:
        return self.paths.join(
            self._files.select("_metadata.file_path"), "file_path", "left_anti"
        )

    @property
    def contents(self) -> DataFrame:
        return self._files.selectExpr("_metadata.file_path", "content AS file_bytes")

    @cached_property
    def lines(self) -> DataFrame:
        """The lines of every file, with the same schema as ``scan_text``."""
        return _with_split_metadata(self._reader().text(self._folder))

    def _reader(self) -> DataFrameReader:
        return self._spark.read.option("recursiveFileLookup", True)


@dataclass(frozen=True)
class _FolderInbox:
    """Base inbox for a folder tree, listed again on every call unless ``listing`` is provided."""

    spark: SparkSession
    folder: str
    listing: FileListing | None = None

    def paths(self, series: FileSeries) -> DataFrame:
        return series.select(self._listing().paths)

    def _listing(self) -> FileListing:
        return self.listing or FileListing(self.spark, self.folder)


class BinaryFolderInbox(_FolderInbox):
    """An inbox that reads whole files of any format from a folder tree as ``file_bytes``."""

    def read(self, series: FileSeries, start: date, end: date) -> DataFrame:
        listing = self._listing()
        empty_files = listing.empty_files.withColumn("file_bytes", F.lit(b""))
        files = _filter_by_period(listing.contents, series, start, end).union(
            empty_files
        )
        return series.select(files, start, end)


class TextFolderInbox(_FolderInbox):
    """An inbox that reads a folder tree of UTF-8 files as ``line_no`` (1-based) and ``line_text``.

    Large files are split across tasks. Zero-byte files are treated as unreadable.
    """

    def read(self, series: FileSeries, start: date, end: date) -> DataFrame:
        listing = self._listing()
        empty_files = listing.empty_files.selectExpr("file_path", "0L", "string(NULL)")
        lines = add_line_numbers(_filter_by_period(listing.lines, series, start, end))
        return series.select(lines.union(empty_files), start, end)


@dataclass(frozen=True)
class TextRecordInbox:
    """An inbox that splits whole ``files`` into one row per record.

    With a quoted dialect, a record may span multiple lines.
    """

    files: Inbox
    dialect: Dialect

    def paths(self, series: FileSeries) -> DataFrame:
        return self.files.paths(series)

    def read(self, series: FileSeries, start: date, end: date) -> DataFrame:
        return split_into_records(self.files.read(series, start, end), self.dialect)


def scan_text(reader: Reader, folder: str, series: FileSeries) -> DataFrame:
    """Read the lines of a series' files, each with its file path and input split offset."""
    # By default, a stream ignores files modified over a week before the newest file it has seen.
    reader.options(
        recursiveFileLookup=True, pathGlobFilter=series.glob, maxFileAge="36500d"
    )
    return _with_split_metadata(reader.text(folder))


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add line numbers to the output of ``scan_text`` without shuffling each file into one task.

    Each task numbers the lines of its splits, and a per-split offset table converts those to file
    line numbers. The scan is materialized first so that both steps see the same splits and files.
    """
    split_keys = ["file_path", "split_start"]
    scanned = materialize(lines.withColumn("_serial", F.monotonically_increasing_id()))
    splits = scanned.groupBy(split_keys).agg(
        F.expr("count(*) AS lines"), F.expr("max(_serial) AS last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = materialize(
        splits.select(*split_keys, (cumulative_lines - F.col("last")).alias("_shift"))
    )
    joined = lookup_join(scanned, offsets, split_keys)
    return joined.selectExpr("file_path", "_serial + _shift AS line_no", "line_text")


def _with_split_metadata(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def _filter_by_period(
    files: DataFrame, series: FileSeries, start: date, end: date
) -> DataFrame:
    """Filter by file date. Spark prunes the listing, so files out of range are never opened."""
    return files.where(series.file_date().between(start.isoformat(), end.isoformat()))
