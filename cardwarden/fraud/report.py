"""The fraud report, with one row per transaction and matched rule.

The report has no primary key, since two transactions by the same client can produce identical
rows. It always uses current client attributes, even for past dates.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.bank import BankTables
from cardwarden.fraud.rules import ALL_RULES, Rule, alerts, max_lookback
from cardwarden.functions.times import DAY, expand_days, midnight, in_time_range
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sizes import fits_broadcast, materialize_if_large
from cardwarden.schema import FRAUD_REPORT, TRANSACTIONS
from cardwarden.storage.scratch import releasing_scratch
from cardwarden.storage.warehouse import Draft


def report_rows(
    bank: BankTables,
    rules: Sequence[Rule] = ALL_RULES,
    day: date | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Build the report for one ``day`` or all days, with ``rule`` and any extra ``columns`` appended.

    Names and phones are joined last, so they are only added to the few flagged rows.
    """
    alerts_df = alerts(bank, columns, rules, day).withColumnRenamed(
        "trans_date", "event_dt"
    )
    contacts_df = bank.clients().selectExpr(
        "client_id", "passport_num AS passport", "fio", "phone"
    )
    label_map = F.create_map(
        *(F.lit(text) for rule in rules for text in (rule.name, rule.label))
    )
    enriched_df = lookup_join(alerts_df, contacts_df, "client_id").withColumn(
        "event_type", label_map[F.col("rule")]
    )
    return enriched_df.select(*FRAUD_REPORT.columns, "rule", *columns)


def write_report(draft: Draft, day: date, rules: Sequence[Rule] = ALL_RULES) -> None:
    """Overwrite the report rows for ``day`` and ``rules``, even if the new result is empty.

    All other rows are preserved. Only transactions from ``day`` and the days covered by the
    rules' lookback window are read.
    """
    with releasing_scratch(draft.spark):
        bank = _load_bank_for_day(draft, day, max_lookback(rules))
        _replace_report_rows(draft, report_rows(bank, rules, day), [day], rules)


def rebuild_report(draft: Draft, rules: Sequence[Rule] = ALL_RULES) -> None:
    """Apply the equivalent of ``write_report`` to every day with transactions, in a single pass."""
    report_location = draft.location(FRAUD_REPORT)
    days = (
        draft.days(TRANSACTIONS)
        if report_location.folders or report_location.adopted
        else ()
    )
    with releasing_scratch(draft.spark):
        _replace_report_rows(
            draft, report_rows(BankTables(draft.read), rules), days, rules
        )


def _load_bank_for_day(draft: Draft, day: date, lookback: timedelta) -> BankTables:
    """Load the bank tables with the transactions for ``day`` and its ``lookback`` window.

    Joining to large dimensions reads the transactions twice, because hot keys are detected first.
    Each read of adopted files scans the full history, so the filtered rows are materialized.
    """
    days = expand_days([day], lookback, after=timedelta(0))
    bank = BankTables(draft.read)
    transactions_df = draft.read(TRANSACTIONS, days)
    if draft.needs_adopted(TRANSACTIONS, days) and not fits_broadcast(
        bank.card_owners()
    ):
        is_in_window = in_time_range(
            "trans_date", midnight(day) - lookback, midnight(day) + DAY
        )
        transactions_df = materialize_if_large(transactions_df.where(is_in_window))
    return bank.replacing({TRANSACTIONS: transactions_df})


def _replace_report_rows(
    draft: Draft, report_df: DataFrame, days: Collection[date], rules: Sequence[Rule]
) -> None:
    is_rebuilt = F.col("event_type").isin([rule.label for rule in rules])
    retained_df = draft.read(FRAUD_REPORT, days).where(~is_rebuilt)
    draft.replace_days(
        FRAUD_REPORT, report_df.drop("rule").unionByName(retained_df), days
    )
