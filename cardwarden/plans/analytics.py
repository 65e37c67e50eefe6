"""Reporting, approximate aggregation and ML jobs over a folder's stored transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwarden.analytics import activity, estimates
from cardwarden.learning import anomalies, declines, forecast, segments, travellers
from cardwarden.plans.dataset import FILE_WATERMARK, Dataset

# Models are trained on data before this date and evaluated on the week starting on it.
HOLDOUT_START = date(2021, 2, 23)


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each transaction with its client, account, city and blacklist flag."""
    return Dataset(spark, folder).bank().enriched_transactions()


def client_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each client's daily activity, with the previous week as a baseline."""
    return activity.client_days(Dataset(spark, folder).bank())


def turnover_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up volume, declines and turnover by day, city and operation type, with subtotals."""
    return activity.turnover(Dataset(spark, folder).bank())


def blacklist_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each blacklisted passport's clients and transactions before and since listing."""
    return activity.listed_passport_usage(Dataset(spark, folder).bank())


def expiring_documents(
    spark: SparkSession, folder: str, today: date = FILE_WATERMARK.date()
) -> DataFrame:
    """Return passports and accounts in use that expire within 30 days."""
    return activity.find_expiring_documents(Dataset(spark, folder).bank(), today)


def approx_active_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct clients per city for each day and its trailing week."""
    return estimates.estimate_active_clients(Dataset(spark, folder).bank())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate central and tail amount quantiles per city and operation type."""
    return estimates.estimate_amount_quantiles(Dataset(spark, folder).bank())


def approx_busiest_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: cards and terminals with at least 0.1% of all transactions."""
    return estimates.find_heavy_hitters(Dataset(spark, folder).bank())


def learn_decline_risk(
    spark: SparkSession, folder: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the decline probability of each transaction on or after the cutoff."""
    return declines.predict_decline_risk(Dataset(spark, folder).bank(), cutoff)


def learn_multi_city_risk(
    spark: SparkSession, folder: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict each client's probability of triggering the multi-city rule in the holdout week."""
    return travellers.predict_multi_city_risk(Dataset(spark, folder).bank(), cutoff)


def learn_client_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster clients into four behaviour segments for use as peer groups."""
    return segments.segment_clients(Dataset(spark, folder).bank())


def learn_transaction_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score how anomalous each transaction's amount, time and location are for its client."""
    return anomalies.score_transaction_anomalies(Dataset(spark, folder).bank())


def forecast_city_volume(
    spark: SparkSession, folder: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Forecast each city's hourly transaction volume for the week starting at the cutoff."""
    return forecast.city_volume_forecast(Dataset(spark, folder).bank(), cutoff)
