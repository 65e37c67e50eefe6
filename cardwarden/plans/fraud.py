"""Jobs that apply the fraud rules to the transactions stored in a dataset folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwarden.bank import BankTables
from cardwarden.fraud import network, probing, report, restatement, travel, triage
from cardwarden.fraud.rules import ACCOUNT, ALL_RULES, MULTI_CITY, PASSPORT, Rule
from cardwarden.functions.times import day_of
from cardwarden.loading.bank_feeds import account_feed, client_feed
from cardwarden.loading.deliveries import first_deliveries
from cardwarden.operators.constraints import WELL_FORMED
from cardwarden.plans.dataset import FIRST_PENDING_DAY, SOURCE_WATERMARK, Dataset
from cardwarden.schema import (
    FRAUD_REPORT,
    SOURCE_ACCOUNTS,
    SOURCE_CLIENTS,
    TRANSACTIONS,
)
from cardwarden.storage.scratch import materialize_and_clean_up

REPORT_DAY = date(2021, 2, 28)
SWEEP_MINUTES = (5, 15, 30, 60, 120, 240)


def fraud_report(
    spark: SparkSession,
    folder: str,
    day: date = REPORT_DAY,
    rules: Sequence[Rule] = ALL_RULES,
) -> DataFrame:
    """Write one day's fraud report to the warehouse and read it back."""
    warehouse = Dataset(spark, folder).new_warehouse()
    draft = warehouse.draft()
    report.write_report(draft, day, rules)
    draft.publish()
    return warehouse.read(FRAUD_REPORT, [day])


def fraud_passport(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Report one day's transactions by clients whose passport is expired or blacklisted."""
    return fraud_report(spark, folder, day, [PASSPORT])


def fraud_expired_account(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Report one day's transactions on accounts whose contract has expired."""
    return fraud_report(spark, folder, day, [ACCOUNT])


def fraud_multi_city(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Report one day's transactions within an hour of the client's transaction in another city."""
    return fraud_report(spark, folder, day, [MULTI_CITY])


def fraud_report_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the fraud report for the full history in one pass and read it back."""
    warehouse = Dataset(spark, folder).new_warehouse()
    draft = warehouse.draft()
    report.rebuild_report(draft)
    draft.publish()
    return warehouse.read(FRAUD_REPORT)


def fraud_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate alert counts, distinct clients and approved amounts by day and rule."""
    return _build_aggregated_view(spark, folder, triage.daily_summary)


def fraud_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each client's flagged transactions into fraud cases."""
    return _build_aggregated_view(spark, folder, triage.cases)


def top_fraud_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five terminals in each city by number of flagged transactions."""
    return _build_aggregated_view(spark, folder, triage.top_terminals)


def premature_blacklist_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return passport alerts on transactions made before the passport was blacklisted."""
    return triage.alerts_before_listing(Dataset(spark, folder).bank())


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terminals that cards used in the week before their first multi-city alert."""
    return _build_aggregated_view(spark, folder, triage.purchase_points)


def fraud_amount_probing(spark: SparkSession, folder: str) -> DataFrame:
    """Detect approvals that follow three rapid declines with decreasing amounts on one card."""
    return probing.detect_amount_probing(Dataset(spark, folder).read(TRANSACTIONS))


def trailing_hour_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the client's activity over a trailing one-hour window for each transaction."""
    return travel.trailing_activity(Dataset(spark, folder).bank())


def multi_city_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """For each multi-city match, return the closest transaction in time from another city."""
    return _build_aggregated_view(spark, folder, travel.evidence)


def multi_city_window_sweep(
    spark: SparkSession, folder: str, minutes: Sequence[int] = SWEEP_MINUTES
) -> DataFrame:
    """Summarize what the multi-city rule would flag for each window length in ``minutes``."""
    return _build_aggregated_view(
        spark, folder, lambda bank: travel.sweep_travel_limits(bank, minutes)
    )


def city_hop_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count clients' rapid moves between cities by origin and destination."""
    return _build_aggregated_view(spark, folder, travel.city_hops)


def restate_reports_for_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts that late-arriving transactions in pending files add to past reports."""
    dataset = Dataset(spark, folder)
    new_df = first_deliveries(
        dataset.waiting_transactions(), dataset.read(TRANSACTIONS), TRANSACTIONS
    )
    late_df = new_df.where(day_of("trans_date") < FIRST_PENDING_DAY)
    return restatement.alerts_from_late_rows(dataset.bank(), late_df)


def report_impact_of_source_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the historical alerts that pending client and account changes would add or drop."""
    dataset = Dataset(spark, folder)
    feeds = client_feed(dataset.read(SOURCE_CLIENTS)), account_feed(
        dataset.read(SOURCE_ACCOUNTS)
    )
    changes = {
        feed.target: feed.records_after(SOURCE_WATERMARK).where(WELL_FORMED)
        for feed in feeds
    }
    return restatement.diff_document_alerts(dataset.bank(), changes)


def linked_client_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of clients linked by a shared passport or phone."""
    return network.client_groups(Dataset(spark, folder).bank())


def blacklist_link_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hop count to the nearest blacklisted client via shared passports or phones."""
    return network.distance_to_blacklist(Dataset(spark, folder).bank())


def terminal_risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Score terminals by propagating risk from blacklisted clients over the client-terminal graph."""
    return network.compute_terminal_risk(Dataset(spark, folder).bank())


def _build_aggregated_view(
    spark: SparkSession, folder: str, build_view: Callable[[BankTables], DataFrame]
) -> DataFrame:
    """Materialize a view and release the much larger joined history it is built from."""
    return materialize_and_clean_up(
        spark, lambda: build_view(Dataset(spark, folder).bank())
    )
