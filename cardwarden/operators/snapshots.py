"""Track changes across a series of full snapshots in one pass, instead of one merge per day.

Snapshot rows have a ``file_date`` and are unique per key and day. ``days`` lists every
snapshot date in order, so a key's window size is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwarden.functions.times import date_array
from cardwarden.operators.merge import differs
from cardwarden.schema import Table


def apply_snapshots(
    stored: DataFrame, snapshots: DataFrame, table: Table, days: Sequence[date]
) -> DataFrame:
    """Return every dimension row state that merging the snapshots day by day would produce.

    ``action`` is the change type and ``deleted`` flags keys missing from the next snapshot.
    Rows flagged ``final`` make up the dimension after the last day.
    """
    changes = _with_change_actions(
        _union_stored_and_snapshots(stored, snapshots, table.columns, days), table
    )
    key_window = _step_window(table.key)
    create_dt = F.expr("last(IF(action = 'inserted', create_dt, NULL), true)").over(
        key_window
    )
    update_dt = F.expr("last(IF(action <> 'unchanged', update_dt, NULL), true)").over(
        key_window
    )
    timestamped = changes.withColumns({"create_dt": create_dt, "update_dt": update_dt})
    return timestamped.selectExpr(
        *table.columns,
        "IF(_step = 0, 'unchanged', action) AS action",
        f"_ends AND _step < {len(days)} AS deleted",
        f"_step = {len(days)} AS final",
    )


def find_dropped_keys(
    stored: DataFrame, snapshots: DataFrame, key: str, days: Sequence[date]
) -> DataFrame:
    """Return the key and ``file_date`` wherever a snapshot drops a key from the previous state.

    The snapshots may contain duplicate keys.
    """
    key_steps = _union_stored_and_snapshots(stored, snapshots, [key], days).distinct()
    last_seen = key_steps.withColumn("_ends", _ends(key)).where(
        f"_ends AND _step < {len(days)}"
    )
    return last_seen.select(key, _day_at_step(days, "_step + 1").alias("file_date"))


def build_version_history(
    snapshots: DataFrame, table: Table, days: Sequence[date]
) -> DataFrame:
    """Build SCD Type 2 history: one row per key and run of consecutive unchanged snapshots.

    ``valid_from`` is the version's first day. ``valid_until`` is the next snapshot date after
    its last day, or null if the version is still current in the last snapshot.
    """
    changes = _with_change_actions(snapshots.withColumn("_step", _step(days)), table)
    valid_from = F.expr("max(IF(action <> 'unchanged', file_date, NULL))").over(
        _step_window(table.key)
    )
    return (
        changes.withColumn("valid_from", valid_from)
        .groupBy(table.key, *table.attributes, "valid_from")
        .agg(_day_at_step(days, "max(_step) + 1").alias("valid_until"))
    )


def _union_stored_and_snapshots(
    stored: DataFrame,
    snapshots: DataFrame,
    columns: Sequence[str],
    days: Sequence[date],
) -> DataFrame:
    """Union the stored rows as step 0 with the snapshots as steps 1 onward."""
    snapshot_steps = snapshots.select(*columns, _step(days).alias("_step"))
    return stored.select(*columns, F.lit(0).alias("_step")).unionByName(snapshot_steps)


def _with_change_actions(df: DataFrame, table: Table) -> DataFrame:
    previous = F.lag(F.struct("_step", *table.attributes)).over(_step_window(table.key))
    action = (
        F.when(F.expr("_previous._step IS DISTINCT FROM _step - 1"), "inserted")
        .when(differs(table.attributes, "_previous"), "updated")
        .otherwise("unchanged")
    )
    with_previous = df.withColumns({"_previous": previous, "_ends": _ends(table.key)})
    return with_previous.withColumn("action", action)


def _ends(key: str) -> Column:
    return ~F.lead("_step").over(_step_window(key)).eqNullSafe(F.expr("_step + 1"))


def _step_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("_step")


def _step(days: Sequence[date]) -> Column:
    return F.array_position(date_array(days), F.col("file_date")).cast("int")


def _day_at_step(days: Sequence[date], step_expr: str) -> Column:
    return F.try_element_at(date_array(days), F.expr(step_expr))
