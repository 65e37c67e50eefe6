"""Fraud alert summaries for analysts: by day, by case and by terminal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.bank import BankTables
from cardwarden.fraud.rules import (
    ALL_RULES,
    MULTI_CITY,
    PASSPORT_EXPIRED,
    Rule,
    flag_transactions,
    matched_rule_names,
)
from cardwarden.functions.measures import is_approved, total
from cardwarden.functions.times import DAY, day_of
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sizes import materialize_if_large
from cardwarden.operators.timeline import with_session_id
from cardwarden.schema import BLACKLIST


def daily_summary(bank: BankTables, rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """Aggregate flagged transactions, distinct clients and approved amount by day and rule.

    The extra rule 'any' counts each flagged transaction once.
    """
    exploded_rules = F.explode(F.array_append(matched_rule_names(rules), "any"))
    return (
        flag_transactions(bank, ["amt", "oper_result"], rules)
        .withColumn("rule", exploded_rules)
        .groupBy("report_dt", "rule")
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("client_id").alias("clients"),
            total(F.when(is_approved(), F.col("amt"))).alias("approved_amount"),
        )
    )


def cases(bank: BankTables, rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """Sessionize each client's flagged transactions into cases, splitting on gaps over 24 hours.

    A calendar day can't span two cases, so transactions are pre-aggregated by day before sorting.
    """
    rule_aggregates = [F.bool_or(rule.name).alias(rule.name) for rule in rules]
    daily_df = (
        flag_transactions(bank, ["amt"], rules)
        .groupBy("client_id", "report_dt")
        .agg(
            F.min("trans_date").alias("opened"),
            F.max("trans_date").alias("closed"),
            F.count("*").alias("transactions"),
            F.sum("amt").alias("amount"),
            *rule_aggregates,
        )
    )
    rule_names = F.array_join(F.sort_array(matched_rule_names(rules)), ",").alias(
        "rules"
    )
    return (
        with_session_id(daily_df, "client_id", "opened", "closed", DAY)
        .groupBy("client_id", "episode")
        .agg(
            F.min("opened").alias("opened"),
            F.max("closed").alias("closed"),
            F.sum("transactions").alias("transactions"),
            total("amount").alias("amount"),
            *rule_aggregates,
        )
        .select("client_id", "opened", "closed", "transactions", "amount", rule_names)
    )


def top_terminals(
    bank: BankTables, places: int = 5, rules: Sequence[Rule] = ALL_RULES
) -> DataFrame:
    """Return each city's top terminals by flagged transaction count, breaking ties by lowest id."""
    flagged_df = flag_transactions(bank, ["terminal"], rules)
    flagged_counts_df = flagged_df.groupBy("terminal").agg(
        F.expr("count(*) AS flagged")
    )
    total_counts_df = bank.transactions.groupBy("terminal").agg(
        F.expr("count(*) AS transactions")
    )
    rank_window = Window.partitionBy("terminal_city").orderBy(
        F.desc("flagged"), "terminal"
    )
    return (
        bank.with_city(flagged_counts_df.join(total_counts_df, "terminal"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .selectExpr(
            "terminal_city",
            "place",
            "terminal AS terminal_id",
            "flagged",
            "transactions",
            "flagged / transactions AS flagged_share",
        )
    )


def alerts_before_listing(bank: BankTables) -> DataFrame:
    """Return passport alerts caused only by a blacklist entry dated after the transaction.

    The passport rule ignores the entry date, so these transactions were valid at the time.
    """
    blacklisted_df = lookup_join(
        bank.card_owners(), bank.read(BLACKLIST), "passport_num"
    )
    return (
        bank.join_by(
            "card_num", bank.transactions, materialize_if_large(blacklisted_df)
        )
        .withColumn("report_dt", day_of("trans_date"))
        .where(f"entry_dt > report_dt AND NOT ({PASSPORT_EXPIRED})")
        .selectExpr(
            "trans_id",
            "client_id",
            "passport_num",
            "trans_date AS event_dt",
            "entry_dt",
            "datediff(entry_dt, report_dt) AS days_early",
        )
    )


def purchase_points(bank: BankTables, days_before: int = 7) -> DataFrame:
    """Find common points of purchase: terminals used shortly before a card's first multi-city alert.

    A cloned card appears in two cities at once, and a terminal used by unusually many such
    cards may be where they were skimmed. ``cards`` counts a terminal's distinct cards, and
    ``alerted_cards`` those that used it 1 to ``days_before`` days before their first alert.
    """
    flagged_df = flag_transactions(bank, ["card_num"], [MULTI_CITY])
    first_alerts_df = flagged_df.groupBy("card_num").agg(
        F.min("report_dt").alias("first_alert")
    )
    # Safe for hot cards: one row per terminal and card, and the date range bounds the set size.
    visits_df = bank.transactions.groupBy("terminal", "card_num").agg(
        F.collect_set(day_of("trans_date")).alias("days")
    )
    in_lookback = (
        f"exists(days, day -> datediff(first_alert, day) BETWEEN 1 AND {days_before})"
    )
    return (
        lookup_join(
            visits_df, materialize_if_large(first_alerts_df), "card_num", "left"
        )
        .withColumn("alerted", F.expr(in_lookback))
        .groupBy("terminal")
        .agg(F.count("*").alias("cards"), F.count_if("alerted").alias("alerted_cards"))
        .where("alerted_cards > 0")
        .withColumn("alerted_share", F.expr("alerted_cards / cards"))
    )
