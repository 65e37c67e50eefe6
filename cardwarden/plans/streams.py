"""Jobs that stream all available rows of a dataset table and return the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwarden.plans.dataset import (
    FILE_WATERMARK,
    SHEET_ROWS,
    SOURCE_WATERMARK,
    TRANSACTION_LINES,
    Dataset,
)
from cardwarden.schema import CLIENTS, SOURCE_CLIENTS, TRANSACTIONS
from cardwarden.streaming import alerts, loads


def stream_insert_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw lines into the insert-only transaction table and return the inserted rows."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    loads.insert_transactions(FILE_WATERMARK).catch_up(
        dataset.stream(TRANSACTION_LINES), warehouse
    )
    return loads.streamed_transactions(warehouse.current())


def stream_client_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of source rows into the client dimension and return the dimension."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    loads.merge_client_changes(SOURCE_WATERMARK).catch_up(
        dataset.stream(SOURCE_CLIENTS), warehouse
    )
    return warehouse.read(CLIENTS)


def stream_terminal_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each terminal's latest state from snapshot rows that may arrive out of order."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    loads.track_terminals(FILE_WATERMARK).catch_up(
        dataset.stream(SHEET_ROWS), warehouse
    )
    return warehouse.read(loads.LATEST_TERMINALS).drop("file_path", "row_no")


def stream_document_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passport and account alerts raised on a stream of raw transactions."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    job = alerts.raise_document_alerts(warehouse, FILE_WATERMARK)
    job.catch_up(dataset.stream(TRANSACTION_LINES), warehouse)
    return warehouse.read(alerts.DOCUMENT_ALERTS)


def stream_multi_city_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the multi-city alerts raised on a stream of transactions."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    alerts.raise_multi_city_alerts(warehouse).catch_up(
        dataset.stream(TRANSACTIONS), warehouse
    )
    alerts_df = warehouse.read(alerts.MULTI_CITY_ALERTS)
    return alerts_df.withColumnsRenamed(
        {"trans_date": "event_dt", "terminal_city": "city"}
    )


def stream_blacklist_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cards to block for a stream of newly blacklisted passports."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    alerts.list_cards_to_block(warehouse, FILE_WATERMARK).catch_up(
        dataset.stream(SHEET_ROWS), warehouse
    )
    return warehouse.read(alerts.CARDS_TO_BLOCK)


def stream_hourly_city_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate transactions, declines and approved amount per city and hour."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    alerts.total_city_hours(warehouse).catch_up(dataset.stream(TRANSACTIONS), warehouse)
    return warehouse.read(alerts.CITY_HOURS)
