"""Streaming jobs that check incoming data against the current state of a warehouse.

They only read that warehouse. With a separate output warehouse, they can run alongside its loads.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.analytics.activity import city_hours
from cardwarden.bank import CLIENT_TIMELINE, BankTables
from cardwarden.fraud.report import report_rows
from cardwarden.fraud.rules import DOCUMENT_RULES, MULTI_CITY
from cardwarden.functions.measures import volume_rollup_aggregates
from cardwarden.functions.times import expand_days, timestamp
from cardwarden.loading.bank_feeds import blacklist_sheet_feed, transaction_feed
from cardwarden.operators.constraints import WELL_FORMED
from cardwarden.operators.frames import distinct_days, first_per_key
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.proximity import with_shortest_window_met
from cardwarden.operators.timeline import filter_events_near_anchors
from cardwarden.schema import BLACKLIST, TOTAL_TYPE, TRANSACTIONS, Table, plain_fields
from cardwarden.sources.inbox import LandedFiles
from cardwarden.storage.scratch import materialize, write_measured
from cardwarden.storage.warehouse import Draft, Warehouse
from cardwarden.streaming.arrivals import deduplicate_batch, ledger_table
from cardwarden.streaming.job import StreamJob

EVALUATED_TRANSACTIONS = ledger_table("judged_transactions")
DOCUMENT_ALERTS = Table(
    "document_alerts",
    plain_fields(
        trans_id="string",
        rule="string",
        event_dt="timestamp_ntz",
        passport="string",
        fio="string",
        phone="string",
    ),
    partition="event_day",
    dated_by="event_dt",
)
_ACTIVITY_FIELDS = plain_fields(
    trans_id="string",
    client_id="string",
    trans_date="timestamp_ntz",
    terminal_city="string",
)
CLIENT_ACTIVITY = Table("client_activity", _ACTIVITY_FIELDS, "trans_day", "trans_date")
MULTI_CITY_ALERTS = Table(
    "multi_city_alerts", _ACTIVITY_FIELDS, "trans_day", "trans_date"
)
CARDS_TO_BLOCK = Table(
    "cards_to_block",
    plain_fields(
        card_num="string",
        account_num="string",
        client_id="string",
        passport_num="string",
        first_file_date="date",
    ),
)
CITY_HOURS = Table(
    "city_hours",
    plain_fields(
        terminal_city="string",
        hour_start="timestamp_ntz",
        transactions="bigint",
        declined="bigint",
        approved_amount=TOTAL_TYPE,
    ),
    partition="trans_day",
    dated_by="hour_start",
)


def raise_document_alerts(warehouse: Warehouse, after: datetime) -> StreamJob:
    """Build a job that deduplicates raw lines and applies the passport and account rules."""

    def apply(draft: Draft, lines_df: DataFrame) -> None:
        snapshot = warehouse.current()
        records_df = transaction_feed(LandedFiles(lines_df)).records_after(after)
        valid_df = materialize(
            records_df.where(WELL_FORMED).drop("raw_text", "key_value")
        )
        batch = deduplicate_batch(draft, EVALUATED_TRANSACTIONS, valid_df, snapshot)
        bank = BankTables(snapshot.read).replacing({TRANSACTIONS: batch.rows})
        alerts_df = report_rows(bank, DOCUMENT_RULES, columns=["trans_id"])
        batch.store_derived(draft, DOCUMENT_ALERTS, alerts_df)

    return StreamJob("raise_document_alerts", apply)


def raise_multi_city_alerts(
    warehouse: Warehouse, limit: timedelta = MULTI_CITY.travel_limit
) -> StreamJob:
    """Build a job that raises one alert per streamed transaction matching the multi-city rule.

    Every new pair includes a row from the micro-batch, so the rule runs on the batch plus the
    stored activity within ``limit`` of it. A late row can therefore flag a transaction that was
    processed much earlier.
    """

    def apply(draft: Draft, transactions_df: DataFrame) -> None:
        bank = BankTables(warehouse.current().read).replacing(
            {TRANSACTIONS: transactions_df}
        )
        batch_df, metrics = write_measured(
            bank.placed_transactions("trans_id"),
            first=F.expr("string(min(trans_date))"),
            last=F.expr("string(max(trans_date))"),
        )
        if not metrics["first"]:
            return
        min_ts = datetime.fromisoformat(metrics["first"])
        max_ts = datetime.fromisoformat(metrics["last"])
        in_window = F.col("trans_date").between(
            timestamp(min_ts) - limit, timestamp(max_ts) + limit
        )
        days = expand_days(distinct_days(batch_df, "trans_date"), limit, limit)
        history_df = draft.read(CLIENT_ACTIVITY, days).where(in_window)
        combined_df = batch_df.unionByName(
            filter_events_near_anchors(history_df, batch_df, CLIENT_TIMELINE, limit)
        )
        evaluated_df = with_shortest_window_met(
            combined_df, CLIENT_TIMELINE, "terminal_city", [limit]
        )
        existing_alerts_df = draft.read(MULTI_CITY_ALERTS, days).where(in_window)
        new_alerts_df = evaluated_df.where("limit_met IS NOT NULL").join(
            existing_alerts_df, "trans_id", "left_anti"
        )
        draft.append(MULTI_CITY_ALERTS, new_alerts_df)
        draft.append(CLIENT_ACTIVITY, batch_df)

    return StreamJob("raise_multi_city_alerts", apply)


def list_cards_to_block(warehouse: Warehouse, after: datetime) -> StreamJob:
    """Build a job that reads sheet rows and lists cards of newly blacklisted passport holders."""

    def apply(draft: Draft, sheet_df: DataFrame) -> None:
        bank = BankTables(warehouse.current().read)
        newly_blacklisted_df = (
            blacklist_sheet_feed(sheet_df)
            .records_after(after)
            .where(WELL_FORMED)
            .groupBy("passport_num")
            .agg(F.min("file_date").alias("first_file_date"))
            .join(bank.read(BLACKLIST), "passport_num", "left_anti")
        )
        holders_df = lookup_join(bank.clients(), newly_blacklisted_df, "passport_num")
        cards_df = lookup_join(bank.card_accounts(), holders_df, "client_id").select(
            CARDS_TO_BLOCK.columns
        )
        combined_df = draft.read(CARDS_TO_BLOCK).unionByName(cards_df)
        draft.replace(
            CARDS_TO_BLOCK,
            first_per_key(combined_df, ["card_num"], ["first_file_date"]),
        )

    return StreamJob("list_cards_to_block", apply)


def total_city_hours(warehouse: Warehouse) -> StreamJob:
    """Build a job that incrementally aggregates transaction volume by city and hour.

    Each micro-batch is merged into the day partitions it affects; other partitions aren't read.
    """

    def apply(draft: Draft, transactions_df: DataFrame) -> None:
        bank = BankTables(warehouse.current().read).replacing(
            {TRANSACTIONS: transactions_df}
        )
        batch_totals_df = materialize(city_hours(bank))
        days = distinct_days(batch_totals_df, "hour_start")
        partial_totals_df = draft.read(CITY_HOURS, days).unionByName(batch_totals_df)
        totals_df = partial_totals_df.groupBy("terminal_city", "hour_start").agg(
            *volume_rollup_aggregates()
        )
        draft.replace_days(CITY_HOURS, totals_df, days)

    return StreamJob("total_city_hours", apply)
