"""Narrow index tables that let a load avoid scanning a fact table's full history.

A load needs two lookups: which of its IDs are already stored, and which cards and terminals are
referenced. Each has an index. An index records the last fact table version it processed, so it
updates incrementally from the folders written since then, regardless of the writer.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import day_of
from cardwarden.operators.frames import empty_frame, union_all
from cardwarden.operators.joins import join_without_broadcast, filter_by_batch_keys
from cardwarden.schema import Table, plain_fields
from cardwarden.storage.scratch import write_measured
from cardwarden.storage.warehouse import Draft, Version, corrections_table

# IDs are only roughly time-ordered, so a new batch overlaps the ID range of this many prior loads.
_RECENT_LOADS = 7


@dataclass(frozen=True)
class Index(ABC):
    facts: Table

    @property
    @abstractmethod
    def table(self) -> Table: ...

    @abstractmethod
    def _add(self, draft: Draft, df: DataFrame) -> None: ...

    def is_usable(self, version: Version) -> bool:
        """Return whether the index was built and no fact rows have been removed since."""
        indexed_version = version.position(self.table.name)
        return (
            indexed_version > 0
            and indexed_version >= version.location(self.facts).rewritten_in
        )

    def update(self, draft: Draft) -> None:
        """Update the index to the draft's base version. Only a build or rebuild scans all facts."""
        unindexed = self._unseen(draft)
        if not self.is_usable(draft):
            draft.clear(self.table)
        if unindexed is not None:
            self._add(draft, unindexed)
        draft.record_position(self.table.name, draft.number - 1)

    def _seen(self, version: Version) -> DataFrame:
        if self.is_usable(version):
            return version.read(self.table)
        return empty_frame(version.spark, self.table.fields)

    def _unseen(self, version: Version) -> DataFrame | None:
        if self.is_usable(version):
            return version.written_after(self.facts, version.position(self.table.name))
        return version.read(self.facts)


@dataclass(frozen=True)
class IdIndex(Index):
    """An index of each stored ID and its ``day``, sorted by ID within each file.

    The maximum ID is tracked in the version metadata. Building the index scans the full history,
    so it also records in the warehouse which days the fact table contains.
    """

    @property
    def table(self) -> Table:
        return Table(
            f"{self.facts.name}_ids", self.facts.fields[:1] + plain_fields(day="date")
        )

    def find(self, version: Version, batch: DataFrame) -> DataFrame:
        """Return the already stored keys of ``batch``, each with all ``days`` recorded for it.

        IDs from recent loads are joined separately. Only the few batch IDs at or below the older
        loads' maximum ID are looked up in the much larger remainder of the index.
        """
        key = self.facts.key
        matches = [empty_frame(version.spark, self.table.fields)]
        if self.is_usable(version):
            default_cutoff = version.number, version.notes.get(self.table.name)
            cutoff_version, max_id = min(
                self._highest_by_version(version).items(), default=default_cutoff
            )
            older = version.written_until(self.table, cutoff_version)
            matches.append(filter_by_batch_keys(older, batch, key, max_id))
            if (
                recent := version.written_after(self.table, cutoff_version)
            ) is not None:
                matches.append(
                    join_without_broadcast(recent, batch.select(key), key, "left_semi")
                )
        if (unindexed := self._unseen(version)) is not None:
            matches.append(filter_by_batch_keys(self._entries(unindexed), batch, key))
        return union_all(matches).groupBy(key).agg(F.collect_set("day").alias("days"))

    def _add(self, draft: Draft, df: DataFrame) -> None:
        key_field = self.facts.fields[0]
        max_id_by_version = (
            self._highest_by_version(draft)
            if draft.location(self.table).folders
            else {}
        )
        previous_max_id = F.lit(draft.notes.get(self.table.name)).cast(key_field.type)
        _, metrics = write_measured(
            self._entries(df).sortWithinPartitions(key_field.name),
            partial(draft.append, self.table),
            highest=F.greatest(F.max(key_field.name), previous_max_id).cast("string"),
            days=F.collect_set("day").cast("array<string>"),
        )
        if not self.is_usable(draft):
            draft.record_days(self.facts, metrics["days"])
        if metrics["highest"] is not None:
            draft.notes[self.table.name] = metrics["highest"]
            max_id_history = sorted(
                (max_id_by_version | {draft.number: metrics["highest"]}).items()
            )
            draft.notes[self._steps_note] = json.dumps(
                max_id_history[-_RECENT_LOADS - 1 :]
            )

    @property
    def _steps_note(self) -> str:
        return f"{self.table.name} by version"

    def _highest_by_version(self, version: Version) -> dict[int, str]:
        """Return the maximum indexed ID after each recent append, keyed by version number."""
        return dict(json.loads(version.notes.get(self._steps_note, "[]")))

    def _entries(self, df: DataFrame) -> DataFrame:
        return df.select(
            self.facts.key, day_of(self.facts.dated_by or "NULL").alias("day")
        )


@dataclass(frozen=True)
class ForeignKeyIndex(Index):
    """An index of the distinct values of a foreign key column."""

    column: str

    @property
    def table(self) -> Table:
        fields = tuple(
            field for field in self.facts.fields if field.name == self.column
        )
        return Table(f"{self.facts.name}_{self.column}_in_use", fields)

    def values(self, version: Version) -> DataFrame:
        """Return the referenced values, possibly with duplicates.

        Unless ``is_exact`` is true, the result may include values that are no longer referenced.
        """
        indexed = self._seen(version)
        unindexed = self._unseen(version)
        return (
            indexed
            if unindexed is None
            else indexed.union(unindexed.select(self.column))
        )

    def is_exact(self, version: Version) -> bool:
        """Return whether there are no corrections, which could leave stale values in the index."""
        return not version.changed_in(corrections_table(self.facts))

    def _add(self, draft: Draft, df: DataFrame) -> None:
        referenced = df.select(self.column).distinct()
        indexed = draft.read(self.table)
        draft.append(
            self.table,
            join_without_broadcast(referenced, indexed, self.column, "left_anti"),
        )


def get_indexes(facts: Table) -> list[Index]:
    """Return a fact table's indexes. Only partitioned tables have enough history to need any."""
    foreign_key_indexes = [
        ForeignKeyIndex(facts, field.name) for field in facts.foreign_keys
    ]
    return [IdIndex(facts), *foreign_key_indexes] if facts.partition else []


@contextmanager
def keeping_indexes(draft: Draft, facts: Table) -> Iterator[None]:
    """Keep a fact table's indexes valid across a rewrite. The block must not change its rows."""
    usable_indexes = [index for index in get_indexes(facts) if index.is_usable(draft)]
    for index in usable_indexes:
        index.update(draft)
    yield
    for index in usable_indexes:
        draft.record_position(index.table.name, draft.number)
