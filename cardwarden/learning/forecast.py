"""Forecasting hourly transaction counts per city."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.analytics.activity import city_hours
from cardwarden.bank import BankTables
from cardwarden.functions.times import day_of, midnight, timestamp
from cardwarden.operators.frames import distinct_days
from cardwarden.storage.scratch import materialize

# Smoothing prior: city and global seasonality have equal weight at this many transactions.
_PRIOR_TRANSACTIONS = 30.0
_WEEK_HOUR_KEY = ["terminal_city", "weekday", "hour"]


def city_volume_forecast(bank: BankTables, cutoff: date) -> DataFrame:
    """Forecast hourly transaction counts for the week from ``cutoff``, per city seen before it.

    The baseline is the city's share of the bank-wide weekly seasonality, adjusted by its own
    hour and weekday factors, which are shrunk towards 1 at low volume. ``predicted`` is the
    median of a Poisson distribution with that mean, which minimises the absolute error.
    ``actual`` is included for evaluation.
    """
    hourly_df = materialize(
        city_hours(bank).select("terminal_city", "hour_start", "transactions")
    )
    history_df = hourly_df.where(day_of("hour_start") < cutoff)
    observed_df = (
        _with_week_hour(history_df)
        .groupBy(_WEEK_HOUR_KEY)
        .agg(F.sum("transactions").alias("seen"))
    )
    horizon_df = (
        history_df.select("terminal_city")
        .distinct()
        .withColumn("step", F.expr("explode(sequence(0, 7 * 24 - 1))"))
        .withColumn(
            "hour_start",
            timestamp(midnight(cutoff)) + F.expr("make_dt_interval(0, step)"),
        )
    )
    week_df = (
        _with_week_hour(horizon_df)
        .join(observed_df, _WEEK_HOUR_KEY, "left")
        .fillna(0, ["seen"])
    )
    poisson_median = "IF(mean > ln(2), floor(mean + 1 / 3 - 0.02 / mean), 0)"
    return (
        _with_expected_count(week_df, distinct_days(history_df, "hour_start"))
        .join(hourly_df, ["terminal_city", "hour_start"], "left")
        .selectExpr(
            "terminal_city",
            "hour_start",
            "nvl(transactions, 0) AS actual",
            f"double({poisson_median}) AS predicted",
        )
    )


def _with_week_hour(df: DataFrame) -> DataFrame:
    weekday = F.weekday(day_of("hour_start"))
    return df.withColumns({"weekday": weekday, "hour": F.hour("hour_start")})


def _with_expected_count(week_df: DataFrame, history_days: list[date]) -> DataFrame:
    """Add each hour's expected count.

    Window partitions are bounded: at most one city's week, or one row per city.
    """

    def window_sum(column: str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*keys))

    def seasonal_factor(period: str) -> Column:
        observed, expected = (
            window_sum(column, "terminal_city", period) for column in ("seen", "usual")
        )
        return (observed + _PRIOR_TRANSACTIONS) / (expected + _PRIOR_TRANSACTIONS)

    city_share = window_sum("seen", "terminal_city") / window_sum(
        "everywhere", "terminal_city"
    )
    weekday_counts = Counter(day.weekday() for day in history_days)
    days_observed = F.lit([weekday_counts[weekday] for weekday in range(7)])[
        F.col("weekday")
    ]
    all_days_mean = window_sum("usual", "terminal_city", "hour") / max(
        len(history_days), 1
    )
    baseline = F.coalesce(F.try_divide("usual", days_observed), all_days_mean)
    return (
        week_df.withColumn("everywhere", window_sum("seen", "weekday", "hour"))
        .withColumn("usual", city_share * F.col("everywhere"))
        .withColumn(
            "mean", baseline * seasonal_factor("hour") * seasonal_factor("weekday")
        )
    )
