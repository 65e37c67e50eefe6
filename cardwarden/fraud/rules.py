"""The three fraud rules. None depends on a transaction's amount, type or result.

passport
    The client's passport expired before the transaction date, or is blacklisted. The blacklist
    entry date is ignored.
account
    The contract for the transaction's own account expired before the transaction date.
multi_city
    The client has a transaction on any card in another city at most one hour before or after,
    and not on a later date. If a pair spans midnight, only the later transaction is flagged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.bank import CLIENT_TIMELINE, BankTables
from cardwarden.functions.times import DAY, HOUR, day_of, midnight, in_time_range
from cardwarden.operators.proximity import with_shortest_window_met
from cardwarden.schema import TRANSACTIONS


@dataclass(frozen=True)
class Rule:
    """A fraud rule, with a ``name`` used in code and summaries and a ``label`` shown in the report."""

    name: str
    label: str


@dataclass(frozen=True)
class DocumentRule(Rule):
    """A rule defined by a SQL ``condition`` on a transaction, its owner and its date, ``report_dt``.

    The condition may reference ``blacklisted`` only if ``reads_blacklist`` is set.
    """

    condition: str
    reads_blacklist: bool = False


@dataclass(frozen=True)
class TravelRule(Rule):
    """A rule that matches if the client has a transaction in another city within ``travel_limit``."""

    travel_limit: timedelta


# A passport with a null expiry date is treated as valid until 2100-12-31.
PASSPORT_EXPIRED = "coalesce(passport_valid_to, DATE '2100-12-31') < report_dt"

# The labels are written to the report's event_type column.
PASSPORT = DocumentRule(
    "passport",
    "Заблокированный или просроченный паспорт",
    f"{PASSPORT_EXPIRED} OR blacklisted",
    reads_blacklist=True,
)
ACCOUNT = DocumentRule("account", "Недействующий договор", "valid_to < report_dt")
MULTI_CITY = TravelRule(
    "multi_city",
    "Совершение операций в разных городах за короткое время",
    travel_limit=HOUR,
)
DOCUMENT_RULES = (PASSPORT, ACCOUNT)
ALL_RULES = (PASSPORT, ACCOUNT, MULTI_CITY)


def flag_transactions(
    bank: BankTables,
    columns: Sequence[str],
    rules: Sequence[Rule] = ALL_RULES,
    day: date | None = None,
) -> DataFrame:
    """Return the transactions that match any of ``rules``, for one ``day`` or all days.

    Each row has ``client_id``, ``trans_date``, its date as ``report_dt``, the requested
    transaction or owner ``columns``, and a boolean column named after each rule. All rules
    share one join.
    """
    document_rules = [rule for rule in rules if isinstance(rule, DocumentRule)]
    travel_limits = {
        rule.name: rule.travel_limit for rule in rules if isinstance(rule, TravelRule)
    }
    if day:
        start = midnight(day) - max_lookback(rules)
        end = midnight(day) + DAY
        in_range_df = bank.transactions.where(in_time_range("trans_date", start, end))
        bank = bank.replacing({TRANSACTIONS: in_range_df})

    df = (
        bank.with_city(bank.transactions, "left")
        if travel_limits
        else bank.transactions
    )
    df = bank.with_owner(df, any(rule.reads_blacklist for rule in document_rules))
    # A literal date lets the optimizer push document predicates below the join to transactions.
    df = df.withColumn("report_dt", F.lit(day) if day else day_of("trans_date"))
    df = df.withColumns({rule.name: F.expr(rule.condition) for rule in document_rules})

    output_cols = ["client_id", "trans_date", "report_dt", *columns]
    rule_names = [rule.name for rule in rules]
    if travel_limits:
        df = df.select(
            *output_cols, "terminal_city", *(rule.name for rule in document_rules)
        )
        df = with_shortest_window_met(
            df, CLIENT_TIMELINE, "terminal_city", list(travel_limits.values())
        )
        df = df.withColumns(
            {name: F.col("limit_met") <= travel_limits[name] for name in travel_limits}
        )
    if day:
        df = df.where(day_of("trans_date") == day)
    return df.select(*output_cols, *rule_names).where(" OR ".join(rule_names))


def alerts(
    bank: BankTables,
    columns: Sequence[str],
    rules: Sequence[Rule] = ALL_RULES,
    day: date | None = None,
) -> DataFrame:
    """Return one row per flagged transaction and matched ``rule``."""
    flagged_df = flag_transactions(bank, columns, rules, day)
    exploded_df = flagged_df.withColumn("rule", F.explode(matched_rule_names(rules)))
    return exploded_df.drop(*(rule.name for rule in rules))


def max_lookback(rules: Sequence[Rule]) -> timedelta:
    """Return the longest lookback that ``rules`` need before the start of a report date."""
    travel_limits = (
        rule.travel_limit for rule in rules if isinstance(rule, TravelRule)
    )
    return max(travel_limits, default=timedelta(0))


def matched_rule_names(rules: Sequence[Rule]) -> Column:
    """Return an array of the names of the rules whose boolean columns are true."""
    return F.array_compact(
        F.array(*(F.expr(f"IF({r.name}, '{r.name}', NULL)") for r in rules))
    )
