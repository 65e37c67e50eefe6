"""Drill-down views for the multi-city rule: trailing windows, evidence and threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.bank import CLIENT_TIMELINE, BankTables
from cardwarden.functions.measures import total
from cardwarden.functions.times import DAY, HOUR, MINUTE, in_micros, to_micros
from cardwarden.operators.frames import single_row_frame
from cardwarden.operators.proximity import (
    find_nearest_in_other_location,
    with_shortest_window_met,
)
from cardwarden.operators.timeline import with_predecessors
from cardwarden.operators.trailing import summarize_trailing_window


def trailing_activity(bank: BankTables, window_duration: timedelta = HOUR) -> DataFrame:
    """Summarize the client's trailing window at each transaction: count, first ID and cities."""
    transactions_df = bank.placed_transactions("trans_id")
    summary_df = summarize_trailing_window(
        transactions_df, CLIENT_TIMELINE, "terminal_city", window_duration
    )
    return summary_df.selectExpr(
        "trans_id",
        "client_id",
        "events AS transactions",
        "first_id AS first_trans_id",
        "size(labels) AS city_count",
        "array_join(labels, '|') AS cities",
    )


def evidence(bank: BankTables, limit: timedelta = HOUR) -> DataFrame:
    """Match each transaction to the client's nearest one in another city within ``limit``.

    Unmatched transactions are dropped, and ties go to the earlier match. ``in_daily_report`` is
    false when all matches fall on the next day, so no daily report includes the transaction.
    """
    transactions_df = bank.placed_transactions("trans_id")
    matches_df = find_nearest_in_other_location(
        transactions_df, CLIENT_TIMELINE, "terminal_city", limit
    )
    nearest = F.expr(
        "IF(later IS NULL OR -earlier.gap_micros <= later.gap_micros, earlier, later)"
    )
    micros_until_midnight = in_micros(DAY) - to_micros("trans_date") % in_micros(DAY)
    is_reported = F.isnotnull("earlier") | (
        F.col("later.gap_micros") < micros_until_midnight
    )
    return matches_df.withColumns(
        {"nearest": nearest, "in_daily_report": is_reported}
    ).selectExpr(
        "trans_id",
        "client_id",
        "terminal_city AS city",
        "nearest.id AS other_trans_id",
        "nearest.place AS other_city",
        "nearest.gap_micros",
        "in_daily_report",
    )


def sweep_travel_limits(bank: BankTables, window_minutes: Sequence[int]) -> DataFrame:
    """Aggregate the transactions the rule would flag under each time limit, in a single pass."""
    window_minutes = sorted(set(window_minutes))
    limits = [minutes * MINUTE for minutes in window_minutes]
    df = with_shortest_window_met(
        bank.placed_transactions("amt"), CLIENT_TIMELINE, "terminal_city", limits
    )
    exploded_limits = F.explode(F.lit(window_minutes)).alias("window_minutes")
    flagged_df = (
        df.where("limit_met IS NOT NULL")
        .groupBy("client_id", "limit_met")
        .agg(F.count("*").alias("transactions"), F.sum("amt").alias("amount"))
        .select("*", exploded_limits)
        .where("limit_met <= make_dt_interval(0, 0, window_minutes)")
    )
    # Add a placeholder row per limit so that limits with no matches still appear in the output.
    padded_df = flagged_df.unionByName(
        single_row_frame(df.sparkSession).select(exploded_limits), True
    )
    return padded_df.groupBy("window_minutes").agg(
        F.expr("nvl(sum(transactions), 0) AS transactions"),
        F.count_distinct("client_id").alias("clients"),
        total("amount").alias("amount"),
    )


def city_hops(bank: BankTables, limit: timedelta = HOUR) -> DataFrame:
    """Count a client's consecutive transactions in different cities within ``limit``, by city pair."""
    transactions_df = bank.placed_transactions("trans_id").withColumnRenamed(
        "terminal_city", "to_city"
    )
    return (
        with_predecessors(transactions_df, CLIENT_TIMELINE, ["to_city"], 1, limit)
        .withColumn("from_city", F.expr("previous[0].to_city"))
        .where("from_city <> to_city")
        .groupBy("from_city", "to_city")
        .agg(
            F.count("*").alias("hops"),
            F.count_distinct("client_id").alias("clients"),
            F.min("gap_micros").alias("min_gap_micros"),
        )
    )
