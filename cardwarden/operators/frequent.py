"""Approximate frequent-value (heavy hitter) detection without counting every distinct value."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-task sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 256
_HOT_SHARE = 0.01


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return each ``column_name`` and string ``key_value`` found in at least ``share`` of the rows.

    The error in the estimated ``count`` is less than a quarter of that threshold. As a result,
    there are no false negatives, no value below half the threshold is returned, and each column
    yields at most ``2 / share`` values.
    """
    # The sketch's error is at most 3.5 / capacity of the row count, and its load factor is 0.75.
    max_items_tracked = ceil(12 / share)
    top_k = ceil(2 / share)
    partial_sketch = F.expr(
        f"approx_top_k_accumulate(key_value, {max_items_tracked}) AS sketch"
    )
    merged_sketch = F.expr(
        f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"
    )
    return (
        df.unpivot([], list(columns), "column_name", "key_value")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(partial_sketch, F.count("*").alias("total"))
        .groupBy("column_name")
        .agg(merged_sketch, F.sum("total").alias("total"))
        .selectExpr(
            "column_name", "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .where(f"count >= {0.75 * share}D * total")
        .selectExpr("column_name", "item AS key_value", "count")
    )


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str | None]]:
    """Return the values found in at least 1% of the rows, up to 200 per column, in one scan."""
    frequent_values = sorted(
        find_frequent_values(df, columns, _HOT_SHARE).collect(), key=str
    )
    return {
        name: [row.key_value for row in frequent_values if row.column_name == name]
        for name in columns
    }
