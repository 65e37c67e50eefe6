"""Database-style constraint checks, implemented as columns and queries.

The ``faults`` column lists a row's violations as comma-separated ``check:column`` entries and is
empty for a valid row. The checks are ``not_null``, ``type``, ``max_length``, ``unique_key`` and
``foreign_key``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.parsing import parse_as
from cardwarden.functions.text import exceeds_length
from cardwarden.operators.frames import with_computed_columns
from cardwarden.operators.frequent import find_hot_keys
from cardwarden.operators.joins import salted_lookup_join, with_membership
from cardwarden.operators.sizes import fits_broadcast, materialize_if_large
from cardwarden.schema import Field
from cardwarden.storage.scratch import materialize

WELL_FORMED = "faults = ''"
MALFORMED = "faults <> ''"


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast columns to their declared types and record row-level violations in ``faults``.

    Values that cannot be cast become null. If the reader failed to parse a row, it reports the
    reason in a ``defect`` column, which then replaces all other faults for that row.
    """
    dtypes = dict(df.dtypes)
    cast_columns, faults = {}, []
    for field in fields:
        name = field.name
        if field.required:
            faults.append(_fault_label(F.isnull(name), "not_null", name))
        if dtypes[name] != field.type:
            cast_columns[name] = _cast_column(name, dtypes[name], field.type)
            cast_failed = F.expr(f"{name} IS NOT NULL AND _typed_{name} IS NULL")
            faults.append(_fault_label(cast_failed, "type", name))
        if field.limit:
            faults.append(
                _fault_label(exceeds_length(name, field.limit), "max_length", name)
            )
    if cast_columns:
        df = with_computed_columns(
            df, {f"_typed_{name}": value for name, value in cast_columns.items()}
        )
    faults_col = F.concat_ws(",", *faults)
    if "defect" in dtypes:
        faults_col = F.coalesce(F.expr("defect || ':*'"), faults_col)
    select_exprs = [
        f"_typed_{name} AS {name}" if name in cast_columns else name for name in dtypes
    ]
    return df.withColumn("faults", faults_col).selectExpr(*select_exprs, "faults")


def with_unique_key_faults(
    df: DataFrame, column: str, group_by: Sequence[str] = (), among: str = "true"
) -> DataFrame:
    """Add a ``unique_key`` fault to every row whose non-null ``column`` occurs more than once.

    Uniqueness is checked per ``group_by`` group, only for rows matching the predicate ``among``.
    """
    keys = [*group_by, column]
    duplicate_keys = materialize_if_large(find_duplicate_keys(df.where(among), keys))
    flagged = with_membership(df, duplicate_keys, keys, "_repeated")
    is_duplicate = F.expr(f"_repeated AND {among}")
    return _append_fault(flagged, is_duplicate, "unique_key", column).drop("_repeated")


def with_foreign_key_faults(
    df: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Add a ``foreign_key`` fault to every row whose non-null ``column`` isn't in ``parent_keys``.

    ``parent_keys`` contains that column and any additional join keys.

    If it is too large to broadcast, it is anti-joined with the distinct keys of ``df``, so ``df``
    is read twice and should be materialized. The missing keys are then joined back by broadcast
    if there are few, or otherwise with hot keys salted by the ``key_value`` column.
    """
    keys = parent_keys.columns
    if fits_broadcast(parent_keys):
        flagged = with_membership(df, parent_keys, keys, "_has_parent")
    else:
        missing_keys = materialize(
            df.select(keys).distinct().join(parent_keys, keys, "left_anti")
        )
        flagged = salted_lookup_join(
            df,
            missing_keys.withColumn("_has_parent", F.lit(False)),
            column,
            hot_keys=lambda: find_hot_keys(df, [column])[column],
            salt_by="key_value",
            how="left",
            more_keys=[key for key in keys if key != column],
        )
    is_orphan = F.expr(f"{column} IS NOT NULL AND NOT _has_parent")
    return _append_fault(flagged, is_orphan, "foreign_key", column).drop("_has_parent")


def has_fault(check: str, column: str = "") -> Column:
    return F.expr(f"contains(faults, '{check}:{column}')")


def explode_faults(df: DataFrame) -> DataFrame:
    """Explode invalid rows into one row per fault, with its ``check_name`` and ``column_name``."""
    exploded = df.where(MALFORMED).withColumn(
        "faults", F.expr("explode(split(faults, ','))")
    )
    return exploded.selectExpr(
        "* EXCEPT (faults)",
        "substring_index(faults, ':', 1) AS check_name",
        "substring_index(faults, ':', -1) AS column_name",
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of ``keys`` that occur more than once, with their count in ``copies``."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).where("copies > 1")


def _cast_column(name: str, from_type: str, to_type: str) -> Column:
    value = F.col(name)
    return (
        parse_as(value, to_type) if from_type == "string" else value.try_cast(to_type)
    )


def _fault_label(condition: Column, check: str, column: str) -> Column:
    return F.when(condition, f"{check}:{column}")


def _append_fault(
    df: DataFrame, condition: Column, check: str, column: str
) -> DataFrame:
    existing_faults = F.expr("nullif(faults, '')")
    return df.withColumn(
        "faults",
        F.concat_ws(",", existing_faults, _fault_label(condition, check, column)),
    )
