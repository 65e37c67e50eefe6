"""Impact of late-arriving data and dimension updates on historical fraud reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.bank import CLIENT_TIMELINE, BankTables
from cardwarden.fraud.rules import DOCUMENT_RULES, MULTI_CITY, alerts
from cardwarden.functions.times import expand_days, is_on_days
from cardwarden.operators.frames import distinct_days
from cardwarden.operators.sizes import materialize_if_large
from cardwarden.operators.timeline import filter_events_near_anchors
from cardwarden.schema import TRANSACTIONS, Table
from cardwarden.storage.scratch import materialize

_ALERT_KEY = ["trans_id", "rule", "report_dt"]


def alerts_from_late_rows(bank: BankTables, late_df: DataFrame) -> DataFrame:
    """Return the new alerts caused by adding late-arriving transactions to the stored ones.

    ``arrived_late`` is false for a stored transaction that is flagged because of a late one. The
    two must be within the travel limit of each other, and any previous alert depends only on
    rows within twice that limit, so the rules are evaluated on just that window of history.
    """
    late_df = materialize(late_df.select(TRANSACTIONS.columns))
    margin = 2 * MULTI_CITY.travel_limit
    days = expand_days(distinct_days(late_df, "trans_date"), margin, margin)
    bank = bank.replacing(
        {TRANSACTIONS: bank.transactions.where(is_on_days("trans_date", days))}
    )
    stored_df = bank.with_owner(bank.transactions)
    nearby_df = filter_events_near_anchors(
        stored_df, bank.with_owner(late_df), CLIENT_TIMELINE, margin
    )
    affected_df = materialize(
        nearby_df.selectExpr(
            *TRANSACTIONS.columns, "false AS arrived_late"
        ).unionByName(late_df.withColumn("arrived_late", F.lit(True)))
    )

    def compute_alerts(transactions_df: DataFrame) -> DataFrame:
        alerts_df = alerts(
            bank.replacing({TRANSACTIONS: transactions_df}),
            ["trans_id", "arrived_late"],
        )
        return alerts_df.select(*_ALERT_KEY, "arrived_late")

    return compute_alerts(affected_df).join(
        compute_alerts(affected_df.where("NOT arrived_late")), _ALERT_KEY, "left_anti"
    )


def diff_document_alerts(
    bank: BankTables, updates: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the document alerts 'added' or 'dropped' by upserting ``updates`` into the dimensions.

    The old and new snapshots are first compared per card, so the rules are evaluated only for
    transactions on cards whose documents changed.
    """
    upserted_tables = {
        table: _upsert_dimension(bank, table, df) for table, df in updates.items()
    }
    updated_bank = bank.replacing(upserted_tables)
    old_df = _card_documents(bank, "old")
    new_df = _card_documents(updated_bank, "new")
    diff_df = old_df.join(new_df, "card_num", "full").where("old IS DISTINCT FROM new")
    changed_cards_df = materialize_if_large(diff_df.select("card_num"))
    affected_df = materialize(
        bank.join_by("card_num", bank.transactions, changed_cards_df, "left_semi")
    )

    def compute_alerts(snapshot: BankTables, change_type: str) -> DataFrame:
        alerts_df = alerts(
            snapshot.replacing({TRANSACTIONS: affected_df}),
            ["trans_id"],
            DOCUMENT_RULES,
        )
        return alerts_df.select(*_ALERT_KEY, F.lit(change_type).alias("change"))

    combined_df = compute_alerts(bank, "dropped").unionByName(
        compute_alerts(updated_bank, "added")
    )
    counts_df = combined_df.groupBy(_ALERT_KEY).agg(
        F.count("*").alias("states"), F.min("change").alias("change")
    )
    return counts_df.where("states = 1").drop("states")


def _upsert_dimension(
    bank: BankTables, table: Table, updates_df: DataFrame
) -> DataFrame:
    unchanged_df = bank.read(table).join(updates_df, table.key, "left_anti")
    return unchanged_df.unionByName(updates_df.select(table.columns))


def _card_documents(bank: BankTables, alias: str) -> DataFrame:
    documents = F.struct("valid_to", "passport_valid_to", "blacklisted").alias(alias)
    return bank.card_owners(with_listing=True).select("card_num", documents)
