"""Point-in-time terminal lookups, since the SCD Type 1 dimension keeps no history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.joins import lookup_join


def with_city_as_of(
    transactions_df: DataFrame, snapshots_df: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    """Add ``terminal_city`` as of each transaction's date.

    The city comes from the latest snapshot on or before that date that contains the terminal,
    falling back to ``dimension_df``. The snapshot's date is returned as ``snapshot_date``. Each
    terminal's history is collected into one array with an entry per snapshot date, so the join
    doesn't duplicate transactions.
    """
    dated_df = snapshots_df.selectExpr(
        "terminal_id", "terminal_city", "file_date AS snapshot_date"
    )
    fallback_df = dimension_df.selectExpr(
        "terminal_id", "terminal_city", "NULL AS snapshot_date"
    )
    entries_df = dated_df.unionByName(fallback_df)
    history_df = entries_df.groupBy(F.col("terminal_id").alias("terminal")).agg(
        F.collect_list(F.struct("snapshot_date", "terminal_city")).alias("_history")
    )
    # The dimension entry has a null date, so it sorts before every snapshot.
    as_of_predicate = (
        "entry -> nvl(entry.snapshot_date <= CAST(trans_date AS DATE), true)"
    )
    return (
        lookup_join(transactions_df, history_df, "terminal", "left")
        .withColumn("_entry", F.expr(f"array_max(filter(_history, {as_of_predicate}))"))
        .select(
            *transactions_df.columns, "_entry.terminal_city", "_entry.snapshot_date"
        )
    )
