"""Merge (upsert) logic as pure functions that compute a table's next state from a batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.joins import lookup_join, join_without_broadcast
from cardwarden.schema import Table


def pack_as_struct(df: DataFrame, key: str, struct_col: str) -> DataFrame:
    """Select the key and a struct of all columns, which is null if unmatched in an outer join."""
    return df.select(key, F.struct(*df.columns).alias(struct_col))


def differs(columns: Sequence[str], struct_col: str) -> Column:
    """Return whether any column differs from the same field in ``struct_col`` (null-safe)."""
    return F.expr(
        " OR ".join(_is_distinct_sql(name, struct_col) for name in columns) or "false"
    )


def differing_columns(columns: Sequence[str], struct_col: str) -> Column:
    """Return the comma-separated names of the columns that differ from ``struct_col``."""
    names = (
        F.expr(f"IF({_is_distinct_sql(name, struct_col)}, '{name}', NULL)")
        for name in columns
    )
    return F.concat_ws(",", *names)


def with_stored_version(
    batch: DataFrame, target_df: DataFrame, table: Table
) -> DataFrame:
    """Add the matching target row as the struct ``stored``, and the upsert ``action``.

    The action is 'inserted', 'updated' if an attribute differs, or 'unchanged'.
    """
    joined = lookup_join(
        batch, pack_as_struct(target_df, table.key, "stored"), table.key, "left"
    )
    return joined.withColumn("action", _upsert_action(table))


def merge_dimension(
    target_df: DataFrame,
    batch: DataFrame,
    table: Table,
    live_keys: DataFrame | None = None,
    needed_keys: DataFrame | None = None,
) -> DataFrame:
    """Apply an SCD Type 1 merge, returning one row per existing or new key with its ``action``.

    The batch must have unique keys. A new key is 'inserted'. An existing row is 'updated' only
    if an attribute differs, and keeps its ``create_dt``; otherwise it is 'unchanged'. An existing
    key missing from both the batch and ``live_keys`` is marked 'deleted', or 'held' if it is in
    ``needed_keys``. Without ``live_keys`` nothing is deleted.

    Keys are unique on every side, so all joins share a single shuffle with no skew.
    """
    key = table.key
    incoming = batch.select(*table.columns, F.lit(True).alias("_in_batch"))
    joined = incoming.join(pack_as_struct(target_df, key, "stored"), key, "full")
    joined = _with_key_flag(joined, live_keys, key, "_live", default=True)
    joined = _with_key_flag(joined, needed_keys, key, "_needed", default=False)
    not_in_batch_sql = (
        "CASE WHEN _live THEN 'unchanged' WHEN _needed THEN 'held' ELSE 'deleted' END"
    )
    action = F.when(F.col("_in_batch"), _upsert_action(table)).otherwise(
        F.expr(not_in_batch_sql)
    )

    def merged_value_sql(name: str) -> str:
        write_actions = "'inserted'" if name == "create_dt" else "'inserted', 'updated'"
        return f"IF(action IN ({write_actions}), {name}, stored.{name}) AS {name}"

    value_exprs = map(merged_value_sql, table.columns[1:])
    return joined.withColumn("action", action).selectExpr(key, *value_exprs, "action")


def _is_distinct_sql(name: str, struct_col: str) -> str:
    return f"{name} IS DISTINCT FROM {struct_col}.{name}"


def _upsert_action(table: Table) -> Column:
    changed = differs(table.attributes, "stored")
    return (
        F.when(F.isnull("stored"), "inserted")
        .when(changed, "updated")
        .otherwise("unchanged")
    )


def _with_key_flag(
    df: DataFrame, keys_df: DataFrame | None, key: str, output_col: str, default: bool
) -> DataFrame:
    if keys_df is None:
        return df.withColumn(output_col, F.lit(default))
    return join_without_broadcast(
        df,
        keys_df.select(key).distinct().withColumn(output_col, F.lit(True)),
        key,
        "left",
    )
