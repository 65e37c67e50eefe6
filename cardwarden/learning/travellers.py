"""Predicting which clients will trigger the multi-city rule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.bank import CLIENT_TIMELINE, BankTables
from cardwarden.fraud.rules import MULTI_CITY
from cardwarden.functions.times import WEEK, day_of
from cardwarden.learning.logistic import fit_logistic_regression
from cardwarden.operators.frames import distinct_days
from cardwarden.operators.proximity import with_shortest_window_met
from cardwarden.storage.scratch import materialize

# Daily aggregates per client, from which the weekly rate features are derived.
_FEATURE_AGGREGATES = {
    "flagged": "count(limit_met)",
    "flagged_days": "int(count(limit_met) > 0)",
    "travel_days": "int(min(hash(terminal_city)) <> max(hash(terminal_city)))",
    "transactions": "count(*)",
}


def predict_multi_city_risk(bank: BankTables, cutoff: date) -> DataFrame:
    """Predict each client's ``probability`` of being flagged in the week starting at ``cutoff``.

    The model is trained on weekly rates as of a week before the cutoff, with labels from that
    last week, and then scores the rates as of the cutoff. The rule never looks ahead to a later
    day, so no data from the cutoff on leaks in. ``flagged_next_week`` is included for evaluation.
    """
    transactions_df = bank.placed_transactions().where(
        day_of("trans_date") < cutoff + WEEK
    )
    daily_df = materialize(
        with_shortest_window_met(
            transactions_df, CLIENT_TIMELINE, "terminal_city", [MULTI_CITY.travel_limit]
        )
        .groupBy("client_id", day_of("trans_date").alias("day"))
        .agg(*(F.expr(expr).alias(name) for name, expr in _FEATURE_AGGREGATES.items()))
    )
    observed_days = distinct_days(daily_df, "day")

    def build_examples(as_of: date) -> DataFrame:
        num_weeks = max(sum(day < as_of for day in observed_days), 1) / WEEK.days
        in_label_week = f"day >= DATE '{as_of}' AND day < DATE '{as_of + WEEK}'"
        features_df = daily_df.groupBy("client_id").agg(
            F.expr(f"any({in_label_week} AND flagged > 0) AS flagged_next_week"),
            *(_log_weekly_rate(name, as_of, num_weeks) for name in _FEATURE_AGGREGATES),
        )
        all_clients_df = (
            bank.clients().select("client_id").join(features_df, "client_id", "left")
        )
        return all_clients_df.fillna(0.0).fillna(False)

    if observed_days and observed_days[0] < cutoff - WEEK:
        probability = fit_logistic_regression(
            build_examples(cutoff - WEEK),
            list(_FEATURE_AGGREGATES),
            "flagged_next_week",
        )
    else:
        # Not enough history to train on, so assume flags recur at their historical rate.
        probability = 1 - F.exp(-F.col("flagged"))
    scored_df = build_examples(cutoff).withColumn("probability", probability)
    return scored_df.select("client_id", "flagged_next_week", "probability")


def _log_weekly_rate(feature: str, as_of: date, num_weeks: float) -> Column:
    return F.expr(
        f"log1p(sum(IF(day < DATE '{as_of}', {feature}, 0)) / {num_weeks}D) AS {feature}"
    )
