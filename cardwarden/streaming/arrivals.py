"""Deduplicate out-of-order transaction records, keeping the earliest delivery of each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.loading.deliveries import get_earliest_records
from cardwarden.loading.feeds import LINEAGE_COLUMNS
from cardwarden.operators.frames import distinct_days
from cardwarden.operators.joins import lookup_join, filter_by_batch_keys
from cardwarden.operators.merge import pack_as_struct
from cardwarden.schema import TRANSACTIONS, Table, plain_fields
from cardwarden.storage.indexes import IdIndex
from cardwarden.storage.scratch import write_measured
from cardwarden.storage.warehouse import Draft, Version


def ledger_table(name: str) -> Table:
    """Define a stream's deduplication ledger, which records each transaction's source line."""
    fields = plain_fields(
        trans_id="string",
        trans_date="timestamp_ntz",
        file_date="date",
        file_path="string",
        row_no="bigint",
    )
    return Table(name, fields, partition="trans_day", dated_by="trans_date")


@dataclass(frozen=True)
class DeduplicatedBatch:
    """A micro-batch's deduplicated records, each with the ledger entry it supersedes, if any.

    An entry is superseded when a record that precedes it in lineage order arrives late.
    """

    firsts: DataFrame
    displaces: bool

    @property
    def rows(self) -> DataFrame:
        return self.firsts.select(TRANSACTIONS.columns)

    def store(self, draft: Draft, table: Table) -> None:
        """Upsert one row per transaction into ``table``."""
        draft.append(table, self.firsts.where("entered IS NULL"))
        if self.displaces:
            draft.correct(table, self.firsts.where("entered IS NOT NULL"))

    def store_derived(self, draft: Draft, table: Table, derived_df: DataFrame) -> None:
        """Append derived rows, any number per record, and delete those of superseded records."""
        superseded_df = self.firsts.where("entered IS NOT NULL").select("entered.*")
        days = distinct_days(superseded_df, "trans_date") if self.displaces else []
        retained_df = lookup_join(
            draft.read(table, days),
            superseded_df.select(table.key),
            table.key,
            "left_anti",
        )
        draft.replace_days(
            table, retained_df.unionByName(derived_df.select(table.columns)), days
        )


def deduplicate_batch(
    draft: Draft, ledger: Table, records_df: DataFrame, snapshot: Version
) -> DeduplicatedBatch:
    """Keep the earliest record per id, if new or preceding its entry, and update ``ledger``.

    An id is new if it is in neither ``ledger`` nor ``snapshot``. Both large tables are filtered
    to the batch's ids first, so a small batch shuffles neither.
    """
    key = TRANSACTIONS.key
    ledger_df = pack_as_struct(
        filter_by_batch_keys(draft.read(ledger), records_df, key), key, "entered"
    )
    existing_ids_df = (
        IdIndex(TRANSACTIONS)
        .find(snapshot, records_df)
        .selectExpr(key, "true AS known")
    )
    precedes_entry = F.struct(*LINEAGE_COLUMNS) < F.struct(
        *(f"entered.{name}" for name in LINEAGE_COLUMNS)
    )
    earliest_df = (
        get_earliest_records(records_df, TRANSACTIONS)
        .join(ledger_df, key, "left")
        .join(existing_ids_df, key, "left")
        .where(F.when(F.isnull("entered"), F.isnull("known")).otherwise(precedes_entry))
    )
    earliest_df, metrics = write_measured(earliest_df, any=F.count("entered") > 0)
    batch = DeduplicatedBatch(earliest_df, displaces=metrics["any"])
    batch.store(draft, ledger)
    return batch
