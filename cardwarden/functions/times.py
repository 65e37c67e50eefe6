"""Helpers for dates and timezone-naive (``TIMESTAMP_NTZ``) timestamps.

``date_trunc``, ``timestampdiff`` and ``lit(datetime)`` all convert through a time zone, which
shifts values that fall in a daylight-saving gap. The expressions here avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


def days_between(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def expand_days(
    days: Collection[date], before: timedelta, after: timedelta
) -> set[date]:
    """Expand ``days`` by the ``before`` and ``after`` margins, each rounded up to whole days."""
    offsets = range(-before // DAY, -(-after // DAY) + 1)
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def in_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp(moment: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'")


def date_array(days: Collection[date]) -> Column:
    """Build an array literal of dates."""
    return F.expr(f"CAST(array({_sql_date_list(days)}) AS ARRAY<DATE>)")


def day_of(column: str) -> Column:
    return F.expr(f"CAST({column} AS DATE)")


def is_on_days(column: str, days: Collection[date]) -> Column:
    """Check whether a date or timestamp falls on one of ``days``.

    A range predicate is added because Parquet statistics can prune on it, but not on the IN list.
    """
    if not days:
        return F.lit(False)
    date_expr = f"CAST({column} AS DATE)"
    in_range = f"{date_expr} BETWEEN DATE '{min(days)}' AND DATE '{max(days)}'"
    return F.expr(f"{in_range} AND {date_expr} IN ({_sql_date_list(days)})")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(
        f"CAST(CAST({column} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({column}))"
    )


def to_micros(column: str) -> Column:
    """Return microseconds since 0001-01-01; never negative, so integer division gives a bucket."""
    elapsed = f"{column} - TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    return F.expr(f"CAST(CAST({elapsed} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)")


def in_time_range(column: str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is in ``[start, end)``; supports Parquet predicate pushdown."""
    return (F.col(column) >= timestamp(start)) & (F.col(column) < timestamp(end))


def change_time() -> Column:
    """Return a row's last-modified time: ``update_dt``, falling back to ``create_dt``."""
    return F.coalesce("update_dt", "create_dt")


def changed_after(watermark: datetime) -> Column:
    """Check whether a row's last-modified time is strictly after ``watermark``.

    Avoids ``coalesce``, which would prevent predicate pushdown to a database or Parquet.
    """
    update_dt = F.col("update_dt")
    watermark_lit = timestamp(watermark)
    return (update_dt > watermark_lit) | (
        update_dt.isNull() & (F.col("create_dt") > watermark_lit)
    )


def not_changed_after(watermark: datetime) -> Column:
    """Match the rows that ``changed_after`` excludes, including those with no timestamps."""
    return F.coalesce(change_time() <= timestamp(watermark), F.lit(True))


def _sql_date_list(days: Collection[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in days)
