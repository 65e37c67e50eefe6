"""Loads that quarantine invalid rows instead of rejecting the whole day."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import days_between, midnight, is_on_days
from cardwarden.loading.checks import find_referenced_keys
from cardwarden.loading.feeds import LINEAGE_COLUMNS, Feed, FileFeed, SourceFeed
from cardwarden.loading.merging import MergeResult, find_deleted_keys, merge_batch
from cardwarden.loading.staging import StagedBatch, stage_day
from cardwarden.operators.constraints import (
    MALFORMED,
    WELL_FORMED,
    with_foreign_key_faults,
    with_unique_key_faults,
)
from cardwarden.operators.frames import union_all
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sizes import materialize_if_large
from cardwarden.schema import BANK_TABLES, Table, plain_fields
from cardwarden.sources.inbox import LandedFiles
from cardwarden.storage.indexes import IdIndex
from cardwarden.storage.scratch import (
    materialize,
    materialize_and_clean_up,
    write_measured,
)
from cardwarden.storage.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

# Quarantined rows from all loads, each with the first ``reason`` that applied and all its ``faults``.
QUARANTINE = Table(
    "quarantine",
    plain_fields(
        table_name="string",
        key_value="string",
        reason="string",
        faults="string",
        file_date="date",
        file_path="string",
        row_no="bigint",
        raw_text="string",
    ),
)

# Maps a quarantine reason to the fact's foreign key column and the valid keys for that column.
ParentLookups = Mapping[str, tuple[str, DataFrame]]


@dataclass(frozen=True)
class QuarantineResult:
    """A batch's ``rows``, with a ``reason`` if quarantined, and the result of merging the valid ones."""

    rows: DataFrame
    extracted: int
    quarantined: int
    merge: MergeResult | None = None


@dataclass(frozen=True)
class PeriodRecords:
    """The well-formed ``records`` for a date range, and the days in that range with no file."""

    records: DataFrame
    missing_days: list[date]


def load_day_with_quarantine(
    warehouse: Warehouse, feeds: Sequence[Feed], day: date | None = None
) -> dict[Table, QuarantineResult]:
    """Load one day's feeds, enforcing unique and foreign keys. ``feeds`` must list parents first.

    A row is quarantined as 'malformed', as 'repeated' if another well-formed row has the same key,
    or as 'orphan' if its parent is neither stored nor being inserted. Tables are then written
    children first, and a key that is still referenced is retained ('held') rather than deleted.
    """
    draft = warehouse.draft()
    return _load_batches_with_quarantine(
        draft, stage_day(draft, feeds, day, keep_text=True)
    )


def reload_sources(
    warehouse: Warehouse, feeds: Sequence[SourceFeed]
) -> dict[Table, QuarantineResult]:
    """Upsert full source tables into their dimensions, quarantining invalid rows and deleting nothing.

    This repairs drift that incremental loads miss: changes made without updating the timestamp.
    """
    draft = warehouse.draft()
    for feed in feeds:
        draft.reset_mark(feed.target)
    batches = stage_day(draft, feeds, None)
    return _load_batches_with_quarantine(
        draft, [replace(batch, live_keys=None) for batch in batches]
    )


def load_facts_with_quarantine(
    warehouse: Warehouse, feed: FileFeed, parents: ParentLookups
) -> DataFrame:
    """Load all pending files for a fact table, and return every record with its ``outcome``.

    The outcome is the first match among 'malformed', the reasons in ``parents``,
    'already_stored', 'repeated' and 'inserted'. An invalid record therefore never blocks a later
    valid record with the same key.
    """
    draft, table = warehouse.draft(), feed.target
    days = feed.days_after(draft.mark(table))
    date_range = (days[0], days[-1]) if days else (date.max, date.max)
    records = feed.records(*date_range).where(is_on_days("file_date", days))
    classified = _insert_valid_records(draft, table, records, parents)
    if days:
        draft.append(QUARANTINE, to_quarantine_rows(classified, table))
        draft.move_mark(table, midnight(days[-1]))
        draft.publish()
    return classified


def reprocess_quarantined_lines(
    warehouse: Warehouse, feed: FileFeed, parents: ParentLookups
) -> DataFrame:
    """Reprocess a fact table's quarantined lines through a feed, usually one with a cleaning step.

    Returns them with their new ``outcome``, as ``load_facts_with_quarantine`` would. Only lines
    that are still invalid stay quarantined, with their original text and their new reason.
    The feed's own inbox isn't read, and its watermark is unchanged.
    """
    draft, table = warehouse.draft(), feed.target
    is_reprocessable = F.expr(f"nvl(table_name = '{table.name}' AND row_no > 1, false)")
    is_reprocessable &= feed.series.file_date().isNotNull()
    quarantined_rows = draft.read(QUARANTINE)
    lines = quarantined_rows.where(is_reprocessable).selectExpr(
        "file_path", "row_no AS line_no", "raw_text AS line_text"
    )
    records = replace(feed, inbox=LandedFiles(lines.distinct())).records()
    classified = _insert_valid_records(draft, table, records, parents)
    draft.replace(
        QUARANTINE,
        quarantined_rows.where(~is_reprocessable).union(
            to_quarantine_rows(classified, table)
        ),
    )
    draft.publish()
    return classified


def read_period(
    warehouse: Warehouse, feed: FileFeed, start_date: date, end_date: date
) -> PeriodRecords:
    """Read the files for a date range without loading them, and quarantine malformed records."""
    draft = warehouse.draft()
    records = quarantine_malformed(
        draft, feed.records(start_date, end_date), feed.target
    )
    draft.publish()
    missing_days = sorted(
        set(days_between(start_date, end_date)) - set(feed.days(start_date, end_date))
    )
    for day in missing_days:
        log.warning("no file named %s was delivered", feed.series.name(day))
    return PeriodRecords(records, missing_days)


def quarantine_malformed(draft: Draft, records: DataFrame, table: Table) -> DataFrame:
    """Materialize the records, quarantine the malformed ones, and return the rest."""
    records = records.withColumn(
        "raw_text", F.when(F.expr(MALFORMED), _raw_text(records, table))
    )
    records, metrics = write_measured(records, malformed=F.count("raw_text"))
    if metrics["malformed"]:
        draft.append(
            QUARANTINE,
            to_quarantine_rows(with_quarantine_reason(records, "malformed"), table),
        )
    return records.where(WELL_FORMED)


def with_quarantine_reason(records: DataFrame, reason: str) -> DataFrame:
    """Set ``reason`` on records that have faults and no reason yet."""
    existing_reason = "reason" if "reason" in records.columns else "NULL"
    first_reason = F.expr(f"nvl({existing_reason}, IF({MALFORMED}, '{reason}', NULL))")
    return records.withColumn("reason", first_reason)


def to_quarantine_rows(records: DataFrame, table: Table) -> DataFrame:
    """Convert the records that have a ``reason`` to the quarantine table's schema."""
    missing_fields = [f for f in QUARANTINE.fields if f.name not in records.columns]
    rows = records.withColumns(
        {f.name: F.lit(None).cast(f.type) for f in missing_fields}
    )
    derived_columns = {
        "table_name": F.lit(table.name),
        "raw_text": _raw_text(rows, table),
    }
    return (
        rows.withColumns(derived_columns)
        .where("reason IS NOT NULL")
        .select(QUARANTINE.columns)
    )


def _raw_text(records: DataFrame, table: Table) -> Column:
    """Return a record's original text, falling back to its values as JSON if the text wasn't kept."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    record_json = F.to_json(F.struct(*table.columns), options)
    return (
        F.coalesce("raw_text", record_json)
        if "raw_text" in records.columns
        else record_json
    )


def _insert_valid_records(
    draft: Draft, table: Table, records: DataFrame, parents: ParentLookups
) -> DataFrame:
    """Append the valid, new records, and return all records with their ``outcome``."""
    IdIndex(table).update(draft)
    classified = materialize_and_clean_up(
        draft.spark, partial(_classify_records, draft, table, records, parents)
    )
    draft.append(table, classified.where("outcome = 'inserted'"))
    return classified


def _classify_records(
    draft: Draft, table: Table, records: DataFrame, parents: ParentLookups
) -> DataFrame:
    key = table.key
    records = materialize(with_quarantine_reason(records, "malformed"))
    existing_keys = materialize_if_large(IdIndex(table).find(draft, records))
    for reason, (column, parent_keys) in parents.items():
        records = with_quarantine_reason(
            with_foreign_key_faults(records, column, parent_keys), reason
        )
    first_occurrences = (
        records.where(WELL_FORMED)
        .groupBy(key)
        .agg(F.min(F.struct(*LINEAGE_COLUMNS)).alias("_first"))
    )
    dedup_outcome = (
        F.when(F.isnull("_first"), "already_stored")
        .when(F.col("_first") == F.struct(*LINEAGE_COLUMNS), "inserted")
        .otherwise("repeated")
    )
    pruned_records = records.withColumn(
        "raw_text", F.when(F.isnotnull("reason"), _raw_text(records, table))
    )
    joined = lookup_join(
        pruned_records,
        lookup_join(first_occurrences, existing_keys, key, "left_anti"),
        key,
        "left",
    )
    return joined.withColumn("outcome", F.coalesce("reason", dedup_outcome)).drop(
        "_first"
    )


def _load_batches_with_quarantine(
    draft: Draft, batches: Sequence[StagedBatch]
) -> dict[Table, QuarantineResult]:
    results: dict[Table, QuarantineResult] = {}
    for batch in batches:
        results[batch.table] = _quarantine_invalid_rows(draft, batch, results)
    for batch in reversed(batches):
        table, result = batch.table, results[batch.table]
        if table.partition:
            IdIndex(table).update(draft)
        valid_rows = result.rows.where("reason IS NULL")
        valid_batch = replace(
            batch, rows=valid_rows, size=result.extracted - result.quarantined
        )
        results[table] = replace(
            result,
            merge=merge_batch(draft, valid_batch, _get_referenced_keys(draft, batch)),
        )
    quarantine_dfs = [
        to_quarantine_rows(result.rows, table)
        for table, result in results.items()
        if result.quarantined
    ]
    if quarantine_dfs:
        draft.append(QUARANTINE, union_all(quarantine_dfs))
    draft.publish()
    return results


def _quarantine_invalid_rows(
    draft: Draft, batch: StagedBatch, prior_results: Mapping[Table, QuarantineResult]
) -> QuarantineResult:
    rows = with_quarantine_reason(batch.rows, "malformed")
    rows = with_quarantine_reason(
        with_unique_key_faults(rows, batch.table.key, among=WELL_FORMED), "repeated"
    )
    for field in batch.table.foreign_keys:
        parent_dfs = [draft.read(field.parent)]
        if field.parent in prior_results:
            parent_dfs.append(prior_results[field.parent].rows.where("reason IS NULL"))
        parent_keys = union_all(
            df.selectExpr(f"{field.parent.key} AS {field.name}") for df in parent_dfs
        )
        rows = with_quarantine_reason(
            with_foreign_key_faults(rows, field.name, parent_keys), "orphan"
        )
    rows, metrics = write_measured(rows, quarantined=F.count("reason"))
    return QuarantineResult(rows, batch.size, metrics["quarantined"])


def _get_referenced_keys(draft: Draft, batch: StagedBatch) -> DataFrame | None:
    if batch.live_keys is None:
        return None
    referenced_key_dfs = [
        find_referenced_keys(draft, child, field.name, find_deleted_keys(draft, batch))
        for child in BANK_TABLES
        for field in child.foreign_keys
        if field.parent == batch.table
    ]
    return union_all(referenced_key_dfs) if referenced_key_dfs else None
