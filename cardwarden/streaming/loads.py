"""Streaming jobs that keep warehouse tables current.

``after`` is the feed's watermark when the stream was set up. It stays fixed because rows and
files may arrive out of order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import to_micros
from cardwarden.loading.bank_feeds import (
    client_feed,
    terminal_sheet_feed,
    transaction_feed,
)
from cardwarden.loading.feeds import LINEAGE_COLUMNS, first_day_after_watermark
from cardwarden.loading.quarantine import quarantine_malformed
from cardwarden.operators.constraints import WELL_FORMED
from cardwarden.operators.frames import distinct_days, first_per_key
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.merge import merge_dimension
from cardwarden.schema import CLIENTS, TERMINALS, TRANSACTIONS, Table, plain_fields
from cardwarden.sources.dated_files import FileSeries
from cardwarden.sources.delimited import DATA_LINE
from cardwarden.sources.inbox import LandedFiles, add_line_numbers
from cardwarden.storage.indexes import IdIndex
from cardwarden.storage.scratch import write_measured
from cardwarden.storage.warehouse import Draft, Version
from cardwarden.streaming.arrivals import deduplicate_batch, ledger_table
from cardwarden.streaming.job import StreamJob

LANDED_LINES = Table(
    "landed_lines",
    plain_fields(
        line_no="bigint", file_path="string", line_text="string", file_date="date"
    ),
    partition="file_date",
    dated_by="file_date",
)
CONSUMED_FILES = Table(
    "consumed_files",
    plain_fields(file_path="string", file_date="date", data_lines="bigint"),
)
INSERTED_TRANSACTIONS = ledger_table("inserted_transactions")
# For each client seen by the stream: its latest change, and its row before the first change.
LATEST_CLIENT_CHANGES = Table("latest_client_changes", CLIENTS.fields)
CLIENTS_BEFORE_STREAM = Table("clients_before_stream", CLIENTS.fields)
LATEST_TERMINALS = Table(
    "latest_terminals",
    TERMINALS.fields[:4]
    + plain_fields(
        first_seen="date",
        last_seen="date",
        live="boolean",
        file_path="string",
        row_no="bigint",
    ),
)


def build_landing_job(series: FileSeries, after: datetime) -> StreamJob:
    """Build a job that appends new files' data lines from ``scan_text`` to ``LANDED_LINES``.

    A file is added to ``CONSUMED_FILES`` in the same commit as its lines, and can then be archived.
    """

    def apply(draft: Draft, scanned_df: DataFrame) -> None:
        is_after_watermark = series.file_date() >= first_day_after_watermark(after)
        lines_df = series.select(add_line_numbers(scanned_df.where(is_after_watermark)))
        data_line_count = F.expr(f"count_if({DATA_LINE}) AS data_lines")
        draft.append(LANDED_LINES, lines_df.where(DATA_LINE))
        draft.append(
            CONSUMED_FILES,
            lines_df.groupBy("file_path", "file_date").agg(data_line_count),
        )

    return StreamJob(f"land_{series.feed}", apply)


def compute_landing_totals(version: Version) -> DataFrame:
    """Count the files, data lines and distinct lines in ``LANDED_LINES`` per file date."""
    return (
        version.read(LANDED_LINES)
        .groupBy("file_date")
        .agg(
            F.count_distinct("file_path").alias("files"),
            F.count("*").alias("data_lines"),
            F.count_distinct("line_text").alias("distinct_lines"),
        )
    )


def insert_transactions(after: datetime) -> StreamJob:
    """Build a job that loads raw lines into the fact table, keeping each new id's earliest one."""

    def apply(draft: Draft, lines_df: DataFrame) -> None:
        records_df = transaction_feed(LandedFiles(lines_df)).records_after(after)
        valid_df = quarantine_malformed(draft, records_df, TRANSACTIONS)
        IdIndex(TRANSACTIONS).update(draft)
        deduplicate_batch(draft, INSERTED_TRANSACTIONS, valid_df, draft).store(
            draft, TRANSACTIONS
        )

    return StreamJob("insert_transactions", apply)


def streamed_transactions(version: Version) -> DataFrame:
    """Return the rows added by ``insert_transactions``, each with its source file date."""
    ledger_df = version.read(INSERTED_TRANSACTIONS)
    transactions_df = version.read(TRANSACTIONS, distinct_days(ledger_df, "trans_date"))
    return lookup_join(
        transactions_df, ledger_df.select("trans_id", "file_date"), "trans_id"
    )


def merge_client_changes(after: datetime) -> StreamJob:
    """Build a job that upserts clients from a stream of source rows; nothing is deleted.

    Only each client's latest change is applied, and it is compared with the client's row from
    before the stream began. The result is thus independent of arrival order and batch boundaries.
    """
    key = CLIENTS.key

    def apply(draft: Draft, batch_df: DataFrame) -> None:
        valid_df = quarantine_malformed(
            draft, client_feed(batch_df).records_after(after), CLIENTS
        )
        prior_changes_df = draft.read(LATEST_CLIENT_CHANGES)
        clients_df = draft.read(CLIENTS)
        candidates_df = valid_df.select(CLIENTS.columns).union(
            prior_changes_df.join(valid_df, key, "left_semi")
        )
        newest_first = [-to_micros("update_dt"), *CLIENTS.columns]
        latest_df, metrics = write_measured(
            first_per_key(candidates_df, [key], newest_first), keys=F.count("*")
        )
        if not metrics["keys"]:
            return
        first_seen_df = latest_df.join(prior_changes_df, key, "left_anti")
        draft.append(
            CLIENTS_BEFORE_STREAM, clients_df.join(first_seen_df, key, "left_semi")
        )
        originals_df = draft.read(CLIENTS_BEFORE_STREAM).join(
            latest_df, key, "left_semi"
        )
        baseline_df = clients_df.join(latest_df, key, "left_anti").union(originals_df)
        draft.replace(CLIENTS, merge_dimension(baseline_df, latest_df, CLIENTS))
        draft.replace(
            LATEST_CLIENT_CHANGES,
            prior_changes_df.join(latest_df, key, "left_anti").union(latest_df),
        )

    return StreamJob("merge_client_changes", apply)


def track_terminals(after: datetime) -> StreamJob:
    """Build a job that reads sheet rows and keeps each terminal's state from its latest file date.

    A terminal is ``live`` if that date is the latest across all terminals.
    """
    state_columns = [*TERMINALS.attributes, "last_seen", "file_path", "row_no"]

    def apply(draft: Draft, sheet_df: DataFrame) -> None:
        records_df = (
            terminal_sheet_feed(sheet_df).records_after(after).where(WELL_FORMED)
        )
        existing_df = draft.read(LATEST_TERMINALS).drop("live")
        incoming_df = records_df.selectExpr(
            "*", "file_date AS first_seen", "file_date AS last_seen"
        )
        newest_first = F.struct(-F.unix_date("last_seen"), *LINEAGE_COLUMNS[1:])
        terminals_df, metrics = write_measured(
            existing_df.unionByName(incoming_df.select(existing_df.columns))
            .groupBy(TERMINALS.key)
            .agg(
                F.min_by(F.struct(*state_columns), newest_first).alias("state"),
                F.min("first_seen").alias("first_seen"),
            )
            .select(TERMINALS.key, "state.*", "first_seen"),
            latest=F.expr("string(max(last_seen))"),
        )
        is_live = F.col("last_seen") == F.lit(metrics["latest"]).cast("date")
        draft.replace(LATEST_TERMINALS, terminals_df.withColumn("live", is_live))

    return StreamJob("track_terminals", apply)
