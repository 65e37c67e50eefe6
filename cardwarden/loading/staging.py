"""Read each feed once into a staging table, which all checks and merges then use."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import midnight, is_on_days
from cardwarden.loading.feeds import (
    Feed,
    FileFeed,
    SourceFeed,
    first_day_after_watermark,
)
from cardwarden.operators.constraints import MALFORMED
from cardwarden.schema import Table, plain_fields
from cardwarden.session import map_concurrently
from cardwarden.storage.scratch import write_measured
from cardwarden.storage.warehouse import Draft

_RECORD_FIELDS = plain_fields(
    key_value="string",
    faults="string",
    file_date="date",
    file_path="string",
    row_no="bigint",
    raw_text="string",
)


def staging_table(target: Table) -> Table:
    """Return the staging table for the last batch extracted for ``target``."""
    return Table(f"stg_{target.name}", target.fields + _RECORD_FIELDS)


def live_keys_table(target: Table) -> Table:
    """Return the staging table for all source keys of ``target`` as of the last extraction."""
    return Table(f"stg_{target.name}_keys", target.fields[:1])


@dataclass(frozen=True)
class StagedBatch:
    """A feed's staged records.

    ``mark`` is the feed's watermark after they are loaded, and ``days`` are the file dates they
    cover. ``live_keys`` are the dimension keys to retain, set only if it is safe to delete the
    rest. ``gap`` is the reason the input as a whole is considered incomplete, if any.
    """

    feed: Feed
    rows: DataFrame
    size: int
    malformed: int
    mark: datetime
    days: Sequence[date] = ()
    live_keys: DataFrame | None = None
    gap: str | None = None

    @property
    def table(self) -> Table:
        return self.feed.target

    def before(self, day: date) -> StagedBatch | None:
        """Return the part of a file batch dated before ``day``, or None if it has no earlier days."""
        days = [file_date for file_date in self.days if file_date < day]
        if not days:
            return None
        rows = self.rows.where(F.col("file_date") < day)
        live_keys = rows if self.live_keys is not None else None
        size, watermark = rows.count(), midnight(days[-1])
        return replace(
            self, rows=rows, size=size, mark=watermark, days=days, live_keys=live_keys
        )


def stage_day(
    draft: Draft, feeds: Sequence[Feed], day: date | None, keep_text: bool = False
) -> list[StagedBatch]:
    """Stage source table changes and the files for ``day``, returning batches in ``feeds`` order.

    A file feed whose watermark has already reached ``day`` is not read and produces no batch.
    """
    if day is None and any(isinstance(feed, FileFeed) for feed in feeds):
        raise ValueError("a file feed needs a day to load")

    def stage_feed(feed: Feed) -> StagedBatch | None:
        if isinstance(feed, SourceFeed):
            return stage_changes(draft, feed)
        if day >= first_day_after_watermark(draft.mark(feed.target)):
            return stage_files(draft, feed, [day], keep_text)
        draft.clear(staging_table(feed.target))
        return None

    return [
        batch for batch in map_concurrently(draft.spark, stage_feed, feeds) if batch
    ]


def stage_changes(draft: Draft, feed: SourceFeed) -> StagedBatch:
    """Stage a source table's rows changed after the watermark, and all of its keys.

    A live source is read in partitions and may change between reads. Extraction is capped at the
    latest change time seen beforehand, so the watermark never advances past a missed change.

    An empty source or a null key more likely indicates a broken extract than intentional
    deletes, so the batch gets a ``gap`` instead of ``live_keys``.
    """
    watermark = draft.mark(feed.target)
    staging = staging_table(feed.target)
    if upper_bound := feed.latest_change(watermark):
        batch = _stage_records(
            draft, feed, feed.records_after(watermark, until=upper_bound)
        )
    else:
        draft.clear(staging)
        batch = StagedBatch(
            feed, draft.read(staging), size=0, malformed=0, mark=watermark
        )
    live_keys, key_counts = write_measured(
        feed.live_keys(),
        partial(draft.replace, live_keys_table(feed.target)),
        total=F.count("*"),
        filled=F.count(feed.target.key),
    )
    if key_counts["total"] == 0:
        return replace(batch, gap="empty_source")
    if key_counts["filled"] < key_counts["total"]:
        return replace(batch, gap="null_key")
    return replace(batch, live_keys=live_keys)


def stage_files(
    draft: Draft, feed: FileFeed, days: Sequence[date], keep_text: bool = False
) -> StagedBatch:
    """Stage the records from a feed's files for ``days``, which must be sorted.

    Only malformed records keep their ``raw_text``, unless ``keep_text`` is set.
    """
    start_date, end_date = days[0], days[-1]
    records = feed.records(start_date, end_date).where(is_on_days("file_date", days))
    batch = replace(_stage_records(draft, feed, records, keep_text), days=days)
    if batch.size == 0 and not feed.days(start_date, end_date):
        return replace(batch, gap="no_file")
    batch = replace(batch, mark=midnight(end_date))
    if not feed.target.is_dimension:
        return batch
    if batch.size == 0:
        return replace(batch, gap="empty_source")
    return replace(batch, live_keys=batch.rows)


def _stage_records(
    draft: Draft, feed: Feed, records: DataFrame, keep_text: bool = False
) -> StagedBatch:
    table = feed.target
    metadata_columns = {
        f.name: F.lit(None) for f in _RECORD_FIELDS if f.name not in records.columns
    }
    if not keep_text:
        metadata_columns.setdefault(
            "raw_text", F.expr(f"IF({MALFORMED}, raw_text, NULL)")
        )
    rows, metrics = write_measured(
        records.withColumns(metadata_columns),
        partial(draft.replace, staging_table(table)),
        size=F.count("*"),
        malformed=F.expr(f"count_if({MALFORMED})"),
        latest=F.expr("CAST(max(update_dt) AS STRING)" if table.is_dimension else "''"),
    )
    watermark = (
        datetime.fromisoformat(metrics["latest"])
        if metrics["latest"]
        else draft.mark(table)
    )
    return StagedBatch(feed, rows, metrics["size"], metrics["malformed"], watermark)
