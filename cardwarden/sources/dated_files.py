"""Select files by the feed and business date in their name: ``<feed>_DDMMYYYY.<extension>``."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import days_between
from cardwarden.operators.frames import with_computed_columns

# Date ranges of up to this many days are filtered by exact file name.
_NAMED_DAYS = 31


@dataclass(frozen=True)
class FileSeries:
    """The dated files of one feed.

    A file name must match the pattern exactly and contain a valid date. Its folder is ignored.
    """

    feed: str
    extension: str

    @property
    def glob(self) -> str:
        return f"{self.feed}_????????.{self.extension}"

    def name(self, day: date) -> str:
        return f"{self.feed}_{day:%d%m}{day.year:04d}.{self.extension}"

    def file_date(self) -> Column:
        """Parse the date from the file name in ``file_path``; null for files outside the series."""
        feed = re.escape(self.feed)
        extension = re.escape(self.extension)
        pattern = rf"\A{feed}_([0-9]{{4}}(?!0000)[0-9]{{4}})\.{extension}\z"
        return F.try_to_date(F.regexp_extract(_file_name(), pattern, 1), "ddMMyyyy")

    def select(
        self, files: DataFrame, start: date = date.min, end: date = date.max
    ) -> DataFrame:
        """Filter to this series' files in an inclusive date range and add ``file_date``."""
        path = F.col("file_path")
        if start <= end and (end - start).days < _NAMED_DAYS:
            # Exact names need no parsing, and suffix filters are pushed down to the Parquet scan.
            dates_by_name = {self.name(day): day for day in days_between(start, end)}
            date_map = F.create_map(
                *(F.lit(value) for pair in dates_by_name.items() for value in pair)
            )
            matched = files.where(
                reduce(or_, map(path.endswith, dates_by_name))
                & _file_name().isin(*dates_by_name)
            )
            return matched.withColumn("file_date", date_map[_file_name()])
        candidates = files.where(path.endswith(f".{self.extension}"))
        dated_files = with_computed_columns(candidates, {"file_date": self.file_date()})
        return dated_files.where(f"file_date BETWEEN DATE '{start}' AND DATE '{end}'")


def _file_name() -> Column:
    return F.substring_index("file_path", "/", -1)
