"""Jobs that run all feeds together against a fresh copy of a dataset's warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.daily import Listener, Milestone, parse_dates, run_days
from cardwarden.functions.times import days_between, not_changed_after, timestamp
from cardwarden.loading.bank_feeds import CleaningTransforms
from cardwarden.loading.checks import violation_counts
from cardwarden.loading.cleaning import fit_client_details
from cardwarden.loading.quarantine import load_day_with_quarantine, reload_sources
from cardwarden.loading.strict import load_day, prepare_day
from cardwarden.operators.frames import union_all
from cardwarden.plans.dataset import FIRST_PENDING_DAY, Dataset
from cardwarden.quality.reconciliation import classify_reload_outcomes
from cardwarden.schema import (
    BANK_TABLES,
    BLACKLIST,
    CLIENTS,
    FRAUD_REPORT,
    SOURCE_TABLES,
    TERMINALS,
    TRANSACTIONS,
    Table,
)
from cardwarden.storage.scratch import new_scratch_path
from cardwarden.storage.warehouse import INITIAL_WATERMARK, Version, Warehouse

FAULTY_DAY = date(2021, 3, 6)
LAST_PENDING_DAY = date(2021, 3, 8)

_COUNTED_FACTS = {"transactions": TRANSACTIONS, "listed_passports": BLACKLIST}


def daily_run(
    spark: SparkSession, folder: str, dates: str | None = "20210302,20210303"
) -> DataFrame:
    """Load and report each of the comma-separated dates, and return the stored fraud report."""
    days = parse_dates(dates)
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    run_days(warehouse, dataset.feeds(), days)
    return warehouse.read(FRAUD_REPORT)


def daily_run_from_workbooks(
    spark: SparkSession,
    folder: str,
    dates: str = "20210309,20210310",
    cleaning: CleaningTransforms | None = None,
) -> DataFrame:
    """Like ``daily_run``, but parse the raw workbooks and text files, as in production."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    run_days(warehouse, dataset.raw_feeds(cleaning), parse_dates(dates))
    return warehouse.read(FRAUD_REPORT)


def replay_dates_out_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Run a later date, then an earlier one, then the later one again.

    The earlier date's files are skipped, the replayed load is a no-op, and the rerun report
    overwrites that day's rows.
    """
    return daily_run(spark, folder, "20210303,20210302,20210303")


def load_warehouse_day(
    spark: SparkSession, folder: str, day: date = FIRST_PENDING_DAY
) -> DataFrame:
    """Load one date's six feeds atomically and return a load summary for each table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    load_result = load_day(warehouse, dataset.feeds(), day)
    version = warehouse.current()

    def summarize_table(table: Table) -> DataFrame:
        counts = _build_count_columns(
            load_result.merges.get(table), "inserted", "updated", "deleted"
        )
        status = F.lit(load_result.status).alias("status")
        return _count_table_rows(version, table, status, *counts).withColumn(
            "mark", _watermark_column(version, table)
        )

    return union_all(map(summarize_table, BANK_TABLES))


def list_load_violations(
    spark: SparkSession, folder: str, day: date = FAULTY_DAY
) -> DataFrame:
    """Dry-run a date's load and count the constraint violations that would reject it."""
    dataset = Dataset(spark, folder)
    dry_run = prepare_day(dataset.new_warehouse().draft(), dataset.feeds(), day)
    return violation_counts(dry_run.version)


def load_warehouse_with_quarantine(
    spark: SparkSession, folder: str, day: date = FAULTY_DAY
) -> DataFrame:
    """Load a date, quarantining invalid rows, and return a load summary for each table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    batches = load_day_with_quarantine(warehouse, dataset.feeds(), day)
    version = warehouse.current()
    return union_all(
        _count_table_rows(
            version,
            table,
            *_build_count_columns(batch, "extracted", "quarantined"),
            *_build_count_columns(
                batch.merge, "inserted", "updated", "deleted", "held"
            ),
        )
        for table, batch in batches.items()
    )


def bootstrap_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Fully load the source database into an empty warehouse and return each row's outcome."""
    feeds = Dataset(spark, folder).source_feeds()
    warehouse = Warehouse.create(spark, new_scratch_path(spark, "warehouse"))
    batches = load_day_with_quarantine(warehouse, feeds)
    outcome_dfs = []
    for source, feed in zip(SOURCE_TABLES, feeds, strict=True):
        id_exprs = f"'{source.name}' AS table_name", "key_value"
        not_extracted_df = feed.rows(not_changed_after(INITIAL_WATERMARK))
        extracted_df = batches[feed.target].rows
        outcome_dfs.append(
            not_extracted_df.selectExpr(*id_exprs, "'not_extracted' AS outcome")
        )
        outcome_dfs.append(
            extracted_df.selectExpr(*id_exprs, "nvl(reason, 'loaded') AS outcome")
        )
    return union_all(outcome_dfs)


def repair_dimension_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fully reload the dimensions from the cleaned sources and return each row's outcome."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    feeds = dataset.source_feeds({CLIENTS: fit_client_details})
    previous_version = warehouse.current()
    batches = reload_sources(warehouse, feeds)
    return union_all(
        classify_reload_outcomes(
            feed, batches[feed.target].rows, previous_version.read(feed.target)
        )
        for feed in feeds
    )


def backfill_days(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_PENDING_DAY,
    end_date: date = LAST_PENDING_DAY,
) -> DataFrame:
    """Backfill day by day until a load is rejected, and return each date's status and row counts.

    These loads only append to the fact tables, so their counts are running totals of new rows.
    """
    dataset = Dataset(spark, folder)
    days = days_between(start_date, end_date)
    summary_dfs, previous_version = [], None
    for result in run_days(dataset.new_warehouse(), dataset.feeds(), days):
        statuses = {result.day: "refused" if result.refused else "loaded"}
        if result.refused:
            statuses |= {day: "not_run" for day in days if day > result.day}
        report_days = [] if result.refused else [result.day]
        summary_dfs.append(
            _summarize_days(result.version, previous_version, statuses, report_days)
        )
        previous_version = result.version
    cumulative_window = Window.orderBy("version")
    running_totals = {
        name: F.sum(name).over(cumulative_window) for name in _COUNTED_FACTS
    }
    date_statuses = F.explode("statuses").alias("run_date", "status")
    counts_df = union_all(summary_dfs).withColumns(running_totals)
    return counts_df.select(date_statuses, *running_totals, "terminals", "report_rows")


def resume_after_stop(
    spark: SparkSession, folder: str, dates: str = "20210302,20210303"
) -> DataFrame:
    """Simulate two failures on a run's last date, restart it, and return the final row counts.

    The first failure occurs when the load is written but not published, the second between the
    load and its report. Each attempt reopens the warehouse.
    """
    dataset = Dataset(spark, folder)
    days = parse_dates(dates)
    root = dataset.new_warehouse().root
    for stop_at in (Milestone.LOAD_WRITTEN, Milestone.LOAD_PUBLISHED, None):
        with suppress(_SimulatedStop):
            run_days(
                Warehouse(spark, root),
                dataset.feeds(),
                days,
                "drill",
                _make_stop_listener(days[-1], stop_at),
            )
            break
    version = Warehouse(spark, root).current()
    return union_all(
        _count_table_rows(version, table).withColumn(
            "mark", _watermark_column(version, table)
        )
        for table in (*BANK_TABLES, FRAUD_REPORT)
    )


class _SimulatedStop(Exception):
    pass


def _make_stop_listener(day: date, milestone: Milestone | None) -> Listener:
    def listener(*event: object) -> None:
        if event == (day, milestone):
            raise _SimulatedStop

    return listener


def _count_table_rows(
    version: Version, table: Table, *extra_columns: Column
) -> DataFrame:
    table_name = F.lit(table.name).alias("table_name")
    return version.read(table).select(
        table_name, *extra_columns, F.count("*").alias("total_rows")
    )


def _build_count_columns(result: object | None, *names: str) -> list[Column]:
    return [
        F.expr(f"{getattr(result, name) if result else 0}L AS {name}") for name in names
    ]


def _watermark_column(version: Version, table: Table) -> Column:
    has_watermark = table in BANK_TABLES
    return (
        timestamp(version.mark(table))
        if has_watermark
        else F.lit(None).cast("timestamp_ntz")
    )


def _summarize_days(
    version: Version,
    previous_version: Version | None,
    statuses: Mapping[date, str],
    report_days: Sequence[date],
) -> DataFrame:
    """Return one row of table counts for the dates that left the warehouse at this version.

    Fact table counts include only the rows written after ``previous_version``.
    """
    dfs_by_metric = {
        name: (
            version.written_after(table, previous_version.number)
            if previous_version
            else version.read(table)
        )
        for name, table in _COUNTED_FACTS.items()
    }
    dfs_by_metric["terminals"] = version.read(TERMINALS)
    dfs_by_metric["report_rows"] = version.read(FRAUD_REPORT, report_days)
    available_dfs = {name: df for name, df in dfs_by_metric.items() if df is not None}
    tagged_df = union_all(
        df.select(F.lit(name).alias("kind")) for name, df in available_dfs.items()
    )
    counts_df = tagged_df.selectExpr(
        *(f"count_if(kind = '{name}') AS {name}" for name in dfs_by_metric)
    )
    status_map = F.create_map(
        *(F.lit(value) for pair in statuses.items() for value in pair)
    )
    return counts_df.withColumns(
        {"version": F.lit(version.number), "statuses": status_map}
    )
