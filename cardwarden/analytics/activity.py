"""Exact activity aggregations by client, city and document."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.bank import BankTables
from cardwarden.functions.measures import (
    volume_rollup_aggregates,
    total,
    volume_aggregates,
)
from cardwarden.functions.times import DAY, day_of, hour_start
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.merge import differs
from cardwarden.operators.sizes import repartition_by_size, materialize_if_large
from cardwarden.schema import BLACKLIST, TOTAL_TYPE


def client_days(bank: BankTables) -> DataFrame:
    """Aggregate daily activity per client, with rolling totals for the prior seven calendar days."""
    daily_df = (
        bank.placed_transactions("card_num", "amt", "oper_result")
        .groupBy("client_id", day_of("trans_date").alias("trans_day"))
        .agg(
            *volume_aggregates(),
            F.count_distinct("card_num").alias("cards"),
            F.count_distinct("terminal_city").alias("cities"),
        )
    )
    client_window = Window.partitionBy("client_id").orderBy(F.unix_date("trans_day"))

    def sum_prior_week(column: str) -> Column:
        return F.coalesce(
            F.sum(column).over(client_window.rangeBetween(-7, -1)), F.lit(0)
        )

    return daily_df.withColumns(
        {
            "prior_week_transactions": sum_prior_week("transactions"),
            "prior_week_amount": sum_prior_week("approved_amount").cast(TOTAL_TYPE),
        }
    )


def turnover(bank: BankTables) -> DataFrame:
    """Roll up volume and exact distinct card counts by day, city and operation type.

    ``level`` is the number of grouping columns for the row. Unknown terminals have a null city.

    Each card's groups are sorted, and at every rollup level the card is counted only on its
    first row within a group. This makes the distinct counts additive, so no task has to hold a
    set of cards per level.
    """
    group_cols = ["trans_day", "terminal_city", "oper_type"]
    df = bank.with_city(bank.transactions, "left").withColumn(
        "trans_day", day_of("trans_date")
    )
    by_card_df = (
        repartition_by_size(df, *group_cols, "card_num")
        .groupBy(*group_cols, "card_num")
        .agg(*volume_aggregates())
    )
    previous_group = F.lag(F.struct(*group_cols)).over(
        Window.partitionBy("card_num").orderBy(*group_cols)
    )
    lagged_df = repartition_by_size(by_card_df, "card_num").withColumn(
        "_previous", previous_group
    )

    def count_first_occurrences(depth: int) -> Column:
        is_first = F.isnull("_previous") | differs(group_cols[:depth], "_previous")
        return F.count(F.when(is_first, F.col("card_num"))).alias(f"_cards_{depth}")

    depths = range(len(group_cols) + 1)
    grouped_df = lagged_df.groupBy(group_cols).agg(
        *volume_rollup_aggregates(), *map(count_first_occurrences, depths)
    )
    level = F.expr(f"int({len(group_cols)} - bit_count(grouping_id())) AS level")
    card_counts = F.array(*(F.sum(f"_cards_{depth}") for depth in depths)).alias(
        "_cards"
    )
    rollup_df = grouped_df.rollup(group_cols).agg(
        level, *volume_rollup_aggregates(), card_counts
    )
    return rollup_df.selectExpr(
        "level",
        *group_cols,
        "transactions",
        "declined",
        "approved_amount",
        "_cards[level] AS cards",
    )


def city_hours(bank: BankTables) -> DataFrame:
    """Aggregate transaction volume by city and clock hour."""
    hour = hour_start("trans_date").alias("hour_start")
    return (
        bank.with_city(bank.transactions)
        .groupBy("terminal_city", hour)
        .agg(*volume_aggregates())
    )


def listed_passport_usage(bank: BankTables) -> DataFrame:
    """Count each blacklisted passport's holders and their activity before and since blacklisting."""
    blacklist_df = bank.read(BLACKLIST)
    holders_df = lookup_join(bank.clients(), blacklist_df, "passport_num")
    cards_df = lookup_join(bank.card_accounts(), holders_df, "client_id").select(
        "card_num", *blacklist_df.columns
    )
    card_daily_df = bank.transactions.groupBy(
        "card_num", day_of("trans_date").alias("trans_day")
    ).agg(*volume_aggregates(), F.max("trans_date").alias("last_used"))
    is_since_listing = F.col("trans_day") >= F.col("entry_dt")
    usage_df = (
        lookup_join(card_daily_df, materialize_if_large(cards_df), "card_num")
        .groupBy("passport_num")
        .agg(
            F.sum(F.when(~is_since_listing, F.col("transactions"))).alias(
                "before_listing"
            ),
            F.sum(F.when(is_since_listing, F.col("transactions"))).alias(
                "since_listing"
            ),
            total(F.when(is_since_listing, F.col("approved_amount"))).alias(
                "approved_since"
            ),
            F.max("last_used").alias("last_used"),
        )
    )
    holder_counts_df = holders_df.groupBy("passport_num").agg(
        F.count("*").alias("clients")
    )
    return (
        blacklist_df.join(holder_counts_df, "passport_num", "left")
        .join(usage_df, "passport_num", "left")
        .selectExpr(
            "passport_num",
            "entry_dt",
            "nvl(clients, 0) AS clients",
            "nvl(before_listing, 0) AS before_listing",
            "nvl(since_listing, 0) AS since_listing",
            f"CAST(nvl(approved_since, 0) AS {TOTAL_TYPE}) AS approved_since",
            "last_used",
        )
    )


def find_expiring_documents(
    bank: BankTables, today: date, within_days: int = 30
) -> DataFrame:
    """Return passports and accounts with transactions that expire in the next ``within_days`` days."""
    expiring_df = (
        bank.card_owners()
        .selectExpr(
            "card_num",
            "client_id",
            "inline(array("
            "struct('passport' AS kind, passport_num AS document, passport_valid_to AS valid_to),"
            " struct('account' AS kind, account_num AS document, valid_to)))",
        )
        .where(F.col("valid_to").between(today, today + within_days * DAY))
    )
    card_usage_df = bank.transactions.groupBy("card_num").agg(
        F.count("*").alias("transactions"), F.max("trans_date").alias("last_used")
    )
    return (
        card_usage_df.join(expiring_df, "card_num")
        .groupBy("kind", "client_id", "document", "valid_to")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.max("last_used").alias("last_used"),
        )
    )
