"""Reconciliation of the feeds against the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.measures import total
from cardwarden.functions.times import (
    changed_after,
    day_of,
    not_changed_after,
    timestamp,
)
from cardwarden.loading.deliveries import get_earliest_records, first_deliveries
from cardwarden.loading.feeds import (
    LINEAGE_COLUMNS,
    Feed,
    SourceFeed,
    first_day_after_watermark,
)
from cardwarden.operators.constraints import MALFORMED, WELL_FORMED
from cardwarden.operators.frames import with_computed_columns
from cardwarden.operators.joins import lookup_join, filter_by_batch_keys
from cardwarden.operators.merge import (
    differing_columns,
    differs,
    pack_as_struct,
    with_stored_version,
)
from cardwarden.schema import TOTAL_TYPE, TRANSACTIONS
from cardwarden.sources.dated_files import FileSeries
from cardwarden.storage.scratch import materialize


def classify_files(
    files_df: DataFrame, watermarks: Mapping[FileSeries, datetime]
) -> DataFrame:
    """Add each file's ``feed``, ``file_date`` and ``status``: 'due', 'skipped' or 'stray'."""

    def match_series(series: FileSeries, watermark: datetime) -> Column:
        day = series.file_date()
        status = (
            F.when(day > watermark.date(), "due").otherwise("skipped").alias("status")
        )
        file_info = F.struct(F.lit(series.feed).alias("feed"), day.alias("day"), status)
        return F.when(day.isNotNull(), file_info)

    first_match = F.coalesce(
        *(match_series(series, watermark) for series, watermark in watermarks.items())
    )
    return with_computed_columns(files_df, {"_found": first_match}).selectExpr(
        *files_df.columns,
        "_found.feed",
        "_found.day AS file_date",
        "nvl(_found.status, 'stray') AS status",
    )


def summarize_backlog(feed: Feed, watermark: datetime) -> DataFrame:
    """Summarize a feed's backlog in one row: pending rows and days, and the first malformed day.

    ``next_mark`` is the furthest a strict load can advance the watermark: to the last file date
    before ``first_malformed_day``, or to a source's latest change unless any of its changes is
    malformed. A duplicate key or a foreign key violation may still stop the load sooner.
    """
    records_df = feed.records_after(watermark)
    if isinstance(feed, SourceFeed):
        pending_df = records_df.selectExpr("faults", "update_dt AS stamp")
        is_loadable = "first_malformed_day IS NULL"
    else:
        files_df = feed.inbox.paths(feed.series).where(
            F.col("file_date") >= first_day_after_watermark(watermark)
        )
        dated_df = records_df.select("faults", "file_date").unionByName(
            files_df.select("file_date"), True
        )
        pending_df = dated_df.selectExpr(
            "faults", "CAST(file_date AS TIMESTAMP_NTZ) AS stamp"
        )
        is_loadable = "nvl(date(stamp) < first_malformed_day, true)"
    daily_df = pending_df.groupBy(day_of("stamp").alias("day")).agg(
        F.count("faults").alias("records"),
        F.expr(f"count_if({MALFORMED}) AS malformed"),
        F.max("stamp").alias("stamp"),
    )
    totals_df = daily_df.selectExpr(
        "nvl(sum(records), 0) AS waiting_rows",
        "nvl(sum(malformed), 0) AS malformed_rows",
        "count(*) AS waiting_days",
        "min(IF(malformed > 0, day, NULL)) AS first_malformed_day",
        "collect_list(stamp) AS stamps",
    )
    max_loadable_ts = F.expr(f"array_max(filter(stamps, stamp -> {is_loadable}))")
    return totals_df.select(
        F.lit(feed.target.name).alias("table_name"),
        timestamp(watermark).alias("mark"),
        *totals_df.columns[:-1],
        F.coalesce(max_loadable_ts, timestamp(watermark)).alias("next_mark"),
    )


def find_pending_changes(
    feed: SourceFeed, stored_df: DataFrame, watermark: datetime
) -> DataFrame:
    """Return the next load's action for each key: 'insert', 'update', 'touch' or 'delete'.

    A 'touch' is a row with a newer timestamp but unchanged attributes. Rows are not validated.
    """
    table = feed.target
    upserts_df = with_stored_version(
        feed.rows(changed_after(watermark)), stored_df, table
    ).select(
        "key_value",
        F.expr("decode(action, 'inserted', 'insert', 'updated', 'update', 'touch')"),
        F.when(
            F.expr("action = 'updated'"), differing_columns(table.attributes, "stored")
        ),
    )
    unmatched_df = stored_df.join(feed.live_keys().distinct(), table.key, "left_anti")
    deletes_df = unmatched_df.selectExpr(table.key, "'delete'", "CAST(NULL AS STRING)")
    changes_df = upserts_df.union(deletes_df).toDF(
        "key_value", "action", "changed_columns"
    )
    return changes_df.select(F.lit(table.name).alias("table_name"), "*")


def find_untracked_drift(
    feed: SourceFeed, stored_df: DataFrame, watermark: datetime
) -> DataFrame:
    """Find drift that incremental loads miss because the rows aren't newer than the watermark.

    A source row that isn't stored is reported as 'missing'. Otherwise, each mismatched attribute
    is reported as 'differs', with both values cast to string.
    """
    table = feed.target
    joined_df = with_stored_version(
        feed.rows(not_changed_after(watermark)), stored_df, table
    )
    comparison_structs = ", ".join(
        f"struct('{name}' AS column_name, 'differs' AS problem,"
        f" string({name}) AS source_value, string(stored.{name}) AS stored_value)"
        for name in table.attributes
    )
    missing_struct = (
        "struct('*' AS column_name, 'missing' AS problem,"
        " string(NULL) AS source_value, string(NULL) AS stored_value)"
    )
    comparisons_df = joined_df.where("action <> 'unchanged'").selectExpr(
        f"'{table.name}' AS table_name",
        "key_value",
        f"inline(IF(stored IS NULL, array({missing_struct}), array({comparison_structs})))",
    )
    return comparisons_df.where(
        "problem = 'missing' OR source_value IS DISTINCT FROM stored_value"
    )


def classify_reload_outcomes(
    feed: SourceFeed, batch_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return each source row's ``outcome`` in a reload, and whether it was ``cleaned``.

    ``batch_df`` holds the reload's rows, and ``stored_df`` is the dimension before the reload. The
    outcome is 'not_extracted', the quarantine reason, or the merge action.
    """
    table = feed.target
    outcomes_df = with_stored_version(batch_df, stored_df, table).select(
        "key_value",
        F.coalesce("reason", "action").alias("outcome"),
        F.struct(*table.attributes).alias("taken"),
    )
    return lookup_join(feed.rows(F.lit(True)), outcomes_df, "key_value", "left").select(
        F.lit(table.name).alias("table_name"),
        "key_value",
        F.expr("nvl(outcome, 'not_extracted') AS outcome"),
        (F.isnotnull("taken") & differs(table.attributes, "taken")).alias("cleaned"),
    )


def compute_control_totals(
    paths_df: DataFrame, records_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Count transaction lines by outcome for each file date, with the lateness of the new rows.

    Every data line is exactly one of malformed, new (the first occurrence of its key) or resent.
    """
    records_df = materialize(
        records_df.select(*TRANSACTIONS.columns, *LINEAGE_COLUMNS, "faults")
    )
    file_counts_df = paths_df.groupBy("file_date").agg(
        F.count_distinct("file_path").alias("files")
    )
    line_counts_df = records_df.groupBy("file_date").agg(
        F.count("*").alias("data_lines"), F.expr(f"count_if({MALFORMED}) AS malformed")
    )
    new_row_stats_df = (
        first_deliveries(records_df, stored_df, TRANSACTIONS)
        .withColumn(
            "days_late", F.expr("datediff(file_date, CAST(trans_date AS DATE))")
        )
        .groupBy("file_date")
        .agg(
            F.count("*").alias("new_rows"),
            total("amt").alias("new_amount"),
            F.expr("count_if(days_late > 0) AS late_rows"),
            F.expr("count_if(days_late < 0) AS early_rows"),
            F.expr("greatest(max(days_late), 0) AS max_days_late"),
        )
    )
    daily_df = file_counts_df.join(line_counts_df, "file_date", "left").join(
        new_row_stats_df, "file_date", "left"
    )
    count_columns = [
        "data_lines",
        "malformed",
        "new_rows",
        "late_rows",
        "early_rows",
        "max_days_late",
    ]
    return daily_df.fillna(0, count_columns).selectExpr(
        "file_date",
        "files",
        "data_lines",
        "malformed",
        "new_rows",
        "data_lines - malformed - new_rows AS resent",
        f"CAST(nvl(new_amount, 0) AS {TOTAL_TYPE}) AS new_amount",
        "late_rows",
        "early_rows",
        "max_days_late",
    )


def find_ignored_corrections(records_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the well-formed transaction records that differ from their key's first version.

    The first version is the stored row, or else the earliest record. Insert-only loading
    keeps that version, so these corrections are never applied.
    """
    table, key = TRANSACTIONS, TRANSACTIONS.key
    valid_df = materialize(
        records_df.where(WELL_FORMED).select(*table.columns, *LINEAGE_COLUMNS, "faults")
    )
    stored_matches_df = filter_by_batch_keys(stored_df, valid_df, key)
    # Stored rows have null lineage columns, so they sort before every incoming record.
    versions_df = valid_df.unionByName(
        stored_matches_df.withColumn("faults", F.lit("")), True
    )
    first_versions_df = pack_as_struct(
        get_earliest_records(versions_df, table), key, "first"
    )
    return (
        lookup_join(valid_df, first_versions_df, key)
        .where(differs(table.attributes, "first"))
        .select(
            "file_path",
            F.col("row_no").alias("line_no"),
            key,
            F.col("first.file_date").alias("first_file_date"),
            differing_columns(table.attributes, "first").alias("changed_columns"),
            F.col("first.amt").alias("first_amt"),
            F.col("amt").alias("resent_amt"),
        )
    )
