"""Atomic (all-or-nothing) loads.

A rejected load publishes its staging tables and violations for debugging, and leaves all
other tables and all watermarks unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.loading.checks import (
    VIOLATIONS,
    BatchCheck,
    find_foreign_key_violations,
    find_batch_violations,
    unmatched_values,
)
from cardwarden.loading.feeds import Feed, FileFeed
from cardwarden.loading.merging import (
    MergeResult,
    ExistingKeys,
    merge_batch,
    resent_keys,
)
from cardwarden.loading.staging import StagedBatch, stage_day, stage_files
from cardwarden.operators.frames import distinct_days, empty_frame, union_all
from cardwarden.schema import BANK_TABLES, Table, plain_fields
from cardwarden.session import run_with_background_tasks, map_concurrently
from cardwarden.storage.indexes import IdIndex, get_indexes
from cardwarden.storage.scratch import write_measured
from cardwarden.storage.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """The result of a load: the new warehouse ``version`` and the merge result for each table."""

    version: Draft
    refused: bool = False
    merges: dict[Table, MergeResult] = field(default_factory=dict)

    @property
    def status(self) -> str:
        return "refused" if self.refused else "loaded"

    def facts_taken(self, table: Table) -> DataFrame:
        """Return the rows merged into a fact table, if any, with ``file_date`` and ``action``."""
        if table in self.merges:
            return self.merges[table].rows
        metadata_fields = plain_fields(file_date="date", action="string")
        return empty_frame(self.version.spark, table.fields + metadata_fields)

    def publish(self) -> Load:
        self.version.publish()
        return self


def load_day(warehouse: Warehouse, feeds: Sequence[Feed], day: date) -> Load:
    """Load all feeds for one business date and publish the tables and watermarks atomically."""
    return prepare_day(warehouse.draft(), feeds, day).publish()


def prepare_day(draft: Draft, feeds: Sequence[Feed], day: date) -> Load:
    """Stage, validate and merge one business date as ``load_day`` does, without publishing.

    Foreign keys are validated against the post-load keys, so a parent can be deleted together
    with its children, and a rejected day reports foreign key violations along with the others.
    """
    tables = dict.fromkeys([*BANK_TABLES, *(feed.target for feed in feeds)])
    index_updates = [
        partial(index.update, draft) for table in tables for index in get_indexes(table)
    ]
    batches = run_with_background_tasks(
        draft.spark, partial(stage_day, draft, feeds, day), index_updates
    )
    tasks = _find_existing_fact_keys, unmatched_values, _find_batch_violations
    existing_keys, unmatched, batch_violations = map_concurrently(
        draft.spark, lambda task: task(draft, batches), tasks
    )
    if _record_violations(
        draft,
        [
            *batch_violations,
            *find_foreign_key_violations(draft, batches, existing_keys, unmatched),
        ],
    ):
        return Load(draft, refused=True)
    # Skip the join to the live keys for dimensions that are known to have no deletes.
    tables_without_deletes = {
        result.field.parent for result in unmatched if not result.parents_leaving
    }
    batches = [
        replace(b, live_keys=None) if b.table in tables_without_deletes else b
        for b in batches
    ]
    return Load(draft, merges=_merge_batches(draft, batches, existing_keys))


def load_feed(
    warehouse: Warehouse,
    feed: Feed,
    day: date | None = None,
    checks: Sequence[BatchCheck] = (),
) -> Load:
    """Load a single feed: either a source table's changes or the files for ``day``.

    Other tables may be ahead of or behind this one, so foreign key validation is left to
    ``checks``.
    """
    draft = warehouse.draft()
    batches = _stage_while_indexing(draft, feed, partial(stage_day, draft, [feed], day))
    if _record_violations(draft, _find_batch_violations(draft, batches, checks)):
        return Load(draft, refused=True).publish()
    return Load(draft, merges=_merge_batches(draft, batches)).publish()


def load_pending_days(
    warehouse: Warehouse, feed: FileFeed, checks: Sequence[BatchCheck] = ()
) -> Load:
    """Load files dated after the feed's watermark in order, stopping at the first rejected day.

    Equivalent to calling ``load_feed`` once per day, but all days are staged and validated
    together, so the table's history is scanned only once.
    """
    draft = warehouse.draft()
    days = feed.days_after(draft.mark(feed.target))
    if not days:
        return Load(draft)
    [batch] = _stage_while_indexing(
        draft, feed, lambda: [stage_files(draft, feed, days)]
    )
    rejected = _record_violations(draft, _find_batch_violations(draft, [batch], checks))
    if rejected:
        violation_days = draft.read(VIOLATIONS).selectExpr(
            f"nvl(file_date, DATE '{days[0]}') AS day"
        )
        batch = batch.before(min(distinct_days(violation_days, "day")))
    return Load(
        draft, rejected, _merge_batches(draft, [batch] if batch else [])
    ).publish()


def _stage_while_indexing(
    draft: Draft, feed: Feed, stage_fn: Callable[[], list[StagedBatch]]
) -> list[StagedBatch]:
    index_updates = (
        [partial(IdIndex(feed.target).update, draft)] if feed.target.partition else []
    )
    return run_with_background_tasks(draft.spark, stage_fn, index_updates)


def _find_existing_fact_keys(
    draft: Draft, batches: Sequence[StagedBatch]
) -> dict[Table, ExistingKeys]:
    fact_batches = [
        batch for batch in batches if batch.size and not batch.table.is_dimension
    ]
    existing_keys = map_concurrently(
        draft.spark, partial(resent_keys, draft), fact_batches
    )
    return {
        batch.table: keys
        for batch, keys in zip(fact_batches, existing_keys, strict=True)
    }


def _find_batch_violations(
    draft: Draft, batches: Sequence[StagedBatch], checks: Sequence[BatchCheck] = ()
) -> list[DataFrame]:
    violations = list(
        chain(
            *map_concurrently(
                draft.spark, lambda b: list(find_batch_violations(b)), batches
            )
        )
    )
    return violations + [
        check(batch, draft) for batch in batches if batch.size for check in checks
    ]


def _merge_batches(
    draft: Draft,
    batches: Sequence[StagedBatch],
    existing_keys: Mapping[Table, ExistingKeys] | None = None,
) -> dict[Table, MergeResult]:
    def merge(batch: StagedBatch) -> tuple[Table, MergeResult]:
        return batch.table, merge_batch(
            draft, batch, resent=(existing_keys or {}).get(batch.table)
        )

    return dict(map_concurrently(draft.spark, merge, batches))


def _record_violations(draft: Draft, violation_dfs: Sequence[DataFrame]) -> bool:
    """Overwrite the violations table and return whether there are any violations."""
    if not violation_dfs:
        draft.clear(VIOLATIONS)
        return False
    write_fn = partial(draft.replace, VIOLATIONS)
    _, metrics = write_measured(
        union_all(violation_dfs), write_fn, violations=F.count("*")
    )
    if metrics["violations"]:
        log.warning(
            "load refused: %d violations, see %s",
            metrics["violations"],
            VIOLATIONS.name,
        )
    return metrics["violations"] > 0
