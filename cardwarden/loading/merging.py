"""Merge a validated batch into its table, reading and rewriting as little stored data as possible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.loading.staging import StagedBatch
from cardwarden.operators.frames import distinct_days
from cardwarden.operators.joins import lookup_join, join_without_broadcast
from cardwarden.operators.merge import merge_dimension, with_stored_version
from cardwarden.operators.sizes import materialize_if_large
from cardwarden.operators.snapshots import apply_snapshots
from cardwarden.schema import Table
from cardwarden.storage.indexes import IdIndex
from cardwarden.storage.scratch import write_measured
from cardwarden.storage.warehouse import Draft, Version


@dataclass(frozen=True)
class MergeResult:
    """The result of merging a batch, with key counts for each action.

    ``rows`` holds the accepted batch rows. For a fact table they include an ``action`` column.
    """

    rows: DataFrame
    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    held: int = 0


class ExistingKeys(NamedTuple):
    """The ``keys`` of a fact batch that are already stored, as returned by ``IdIndex.find``."""

    keys: DataFrame
    count: int


def merge_batch(
    draft: Draft,
    batch: StagedBatch,
    referenced_keys: DataFrame | None = None,
    resent: ExistingKeys | None = None,
) -> MergeResult:
    """Merge a batch whose keys are unique within each day, and advance its feed's watermark.

    A dimension retains ``referenced_keys`` even if they were deleted from the source, and keeps its
    storage location if nothing changes. For a fact batch, ``resent`` holds the keys that are
    already stored; they are looked up if not provided.
    """
    table = batch.table
    previous_location = draft.location(batch.table)
    draft.move_mark(table, batch.mark)
    if not table.is_dimension:
        return (
            _merge_facts(draft, batch, resent)
            if batch.size
            else MergeResult(_mark_inserted(batch.rows))
        )
    if len(batch.days) > 1:
        result = _merge_snapshots(draft, batch)
    elif _is_noop_batch(draft, batch):
        return MergeResult(batch.rows)
    else:
        result = _merge_changes(draft, batch, referenced_keys)
    if not (result.inserted or result.updated or result.deleted):
        draft.locations[table.name] = previous_location
    return result


def resent_keys(version: Version, batch: StagedBatch) -> ExistingKeys:
    """Find the batch keys that already exist in the table.

    The result is small and materialized, so joining with it avoids shuffling the batch's wide rows.
    """
    matched_keys = IdIndex(batch.table).find(version, batch.rows)
    keys, metrics = write_measured(matched_keys, keys=F.count("*"))
    return ExistingKeys(keys, metrics["keys"])


def find_deleted_keys(version: Version, batch: StagedBatch) -> DataFrame:
    """Return the stored dimension keys that no longer exist in the batch's source."""
    key = batch.table.key
    stored_keys = version.read(batch.table).select(key)
    if batch.live_keys is None:
        return stored_keys.where("false")
    return join_without_broadcast(stored_keys, batch.live_keys, key, "left_anti")


def _is_noop_batch(version: Version, batch: StagedBatch) -> bool:
    """Return whether the batch is an empty delta with no deletes, or a snapshot equal to the table."""
    if not batch.size:
        return find_deleted_keys(version, batch).isEmpty()
    if not batch.days:
        return False
    columns = [batch.table.key, *batch.table.attributes]
    combined_rows = (
        version.read(batch.table).select(columns).union(batch.rows.select(columns))
    )
    # Identical rows cancel out in the XOR checksum, so changes are detected without shuffling rows.
    if combined_rows.agg(F.bit_xor(F.xxhash64(*columns))).first()[0]:
        return False
    return combined_rows.groupBy(columns).count().where("count <> 2").isEmpty()


def _merge_changes(
    draft: Draft, batch: StagedBatch, referenced_keys: DataFrame | None
) -> MergeResult:
    table = batch.table
    _, counts = write_measured(
        merge_dimension(
            draft.read(table), batch.rows, table, batch.live_keys, referenced_keys
        ),
        lambda merged: draft.replace(table, merged.where("action <> 'deleted'")),
        **_build_action_counts("inserted", "updated", "deleted", "held"),
    )
    return MergeResult(batch.rows, **counts)


def _merge_snapshots(draft: Draft, batch: StagedBatch) -> MergeResult:
    table = batch.table
    _, counts = write_measured(
        apply_snapshots(draft.read(table), batch.rows, table, batch.days),
        lambda states: draft.replace(table, states.where("final")),
        **_build_action_counts("inserted", "updated"),
        deleted=F.count_if("deleted"),
    )
    return MergeResult(batch.rows, **counts)


def _merge_facts(
    draft: Draft, batch: StagedBatch, resent: ExistingKeys | None
) -> MergeResult:
    table = batch.table
    overwrite = batch.feed.update_existing
    rows = batch.rows.select(*table.columns, "file_date")
    row_count = batch.size
    if len(batch.days) > 1:
        rows, duplicate_count = _deduplicate_by_key(rows, table.key, latest=overwrite)
        row_count -= duplicate_count
    resent = resent or resent_keys(draft, batch)
    new_rows = lookup_join(rows, resent.keys.select(table.key), table.key, "left_anti")
    accepted_rows = _mark_inserted(new_rows)
    updated_count = 0
    if overwrite and resent.count:
        matched_rows, updated_count = _update_existing_facts(
            draft, table, rows, resent.keys
        )
        accepted_rows = accepted_rows.unionByName(matched_rows)
    draft.append(table, new_rows)
    return MergeResult(
        accepted_rows, inserted=row_count - resent.count, updated=updated_count
    )


def _deduplicate_by_key(
    rows: DataFrame, key: str, latest: bool
) -> tuple[DataFrame, int]:
    """Return each key's row from its earliest or ``latest`` day, and the number of rows dropped.

    Only the keys are shuffled, not the full rows.
    """
    date_to_keep = (F.max if latest else F.min)("file_date").alias("_winner")
    duplicate_keys = (
        rows.groupBy(key)
        .agg(date_to_keep, F.count("*").alias("_versions"))
        .where("_versions > 1")
    )
    duplicate_keys, metrics = write_measured(
        duplicate_keys, superseded=F.expr("nvl(sum(_versions - 1), 0)")
    )
    deduplicated = lookup_join(rows, duplicate_keys, key, "left").where(
        "_winner IS NULL OR _winner = file_date"
    )
    return deduplicated.select(rows.columns), metrics["superseded"]


def _update_existing_facts(
    draft: Draft, table: Table, rows: DataFrame, resent: DataFrame
) -> tuple[DataFrame, int]:
    """Update the stored rows that changed. Return all redelivered rows and the number updated."""
    keys = resent.select(table.key)
    candidates = draft.read(
        table, _get_affected_days(resent) if table.partition else None
    )
    stored_rows = materialize_if_large(
        lookup_join(candidates, keys, table.key, "left_semi")
    )
    matched_rows = with_stored_version(
        lookup_join(rows, keys, table.key, "left_semi"), stored_rows, table
    )
    matched_rows, metrics = write_measured(
        matched_rows.drop("stored"), **_build_action_counts("updated")
    )
    if metrics["updated"]:
        draft.correct(table, matched_rows.where("action = 'updated'"))
    return matched_rows, metrics["updated"]


def _get_affected_days(resent: DataFrame) -> list[date]:
    return distinct_days(resent.selectExpr("explode(days) AS day"), "day")


def _mark_inserted(rows: DataFrame) -> DataFrame:
    return rows.withColumn("action", F.lit("inserted"))


def _build_action_counts(*actions: str) -> dict[str, Column]:
    return {action: F.expr(f"count_if(action = '{action}')") for action in actions}
