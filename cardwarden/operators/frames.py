"""General-purpose helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.times import day_of
from cardwarden.schema import Field


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty_frame(spark: SparkSession, fields: Sequence[Field]) -> DataFrame:
    null_exprs = [f"CAST(NULL AS {field.type}) AS {field.name}" for field in fields]
    return single_row_frame(spark).selectExpr(*null_exprs).where("false")


def single_row_frame(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame for selecting literals."""
    return spark.range(0, 1, 1, 1)


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, for expensive expressions used in downstream filters.

    Predicate pushdown inlines a projected column's expression at every reference in a filter.
    Columns produced by a generator are evaluated only once per row.
    """
    computed = F.struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(computed)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts first by ``order_by``.

    Uses an aggregate so that heavily duplicated keys are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def distinct_days(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct dates in a date or timestamp column (few enough to collect)."""
    days = df.select(day_of(column).alias("day")).where("day IS NOT NULL").distinct()
    return sorted(row.day for row in days.collect())
